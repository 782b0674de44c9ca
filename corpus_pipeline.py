"""From raw documents to a mixed and sharded training corpus, stage by stage.

Each stage takes the documents that the stage before it kept and returns the ones
it keeps; its result is written as Parquet and read again, so a lost executor
never costs more than one stage.

Decisions belong to rows, not ids: rows without an id, or with the same id and other
texts, are judged each by their own text. Rows equal in both share their fate, but for
the stage against duplicates, which keeps one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.contamination import find_contamination
from gaugeflow.llm.host_rules import judge_documents
from gaugeflow.llm.mixing import repeat_documents
from gaugeflow.llm.near_duplicates import group_near_duplicates
from gaugeflow.llm.sharding import N_SHARDS, assign_shards, shard_names
from gaugeflow.plans.common import write_and_reload


def row_key() -> Column:
    """What the operators take as id: a number from a row's id and text."""
    return F.xxhash64("doc_id", "text")


def keep_rows(docs: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of ``docs`` whose key is among the ``doc_id`` of ``keys``, or isn't with ``left_anti``."""
    chosen = keys.select(F.col("doc_id").alias("chosen_key"))
    return docs.join(chosen, F.xxhash64(docs["doc_id"], docs["text"]) == F.col("chosen_key"), how)


def pass_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the text rules and whose host is not rejected."""
    return keep_rows(docs, judge_documents(docs.withColumn("doc_id", row_key())).where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    classes = group_near_duplicates(docs.withColumn("doc_id", row_key())).where("doc_id = class_id")
    first = write_and_reload(spark, classes.groupBy("doc_id").agg(F.count("*").alias("n")), "first-of-groups")
    # Only rows that repeat in full are brought together.
    repeated = keep_rows(docs, first.where("n > 1")).dropDuplicates(["doc_id", "text"])
    return keep_rows(docs, first.where("n = 1")).unionByName(repeated)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return keep_rows(docs, find_contamination(docs.withColumn("doc_id", row_key()), benchmark), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as a mix of the sources to their target weights takes them."""
    keyed = docs.withColumn("given_id", F.col("doc_id")).withColumn("doc_id", row_key())
    return repeat_documents(keyed).withColumn("doc_id", F.col("given_id")).select(*docs.columns)


def place_on_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with the shard that each belongs to."""
    return assign_shards(docs, ["doc_id"], shard_names(N_SHARDS))


STAGES = [
    ("quality_rules", pass_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
    ("shards", place_on_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the mixed documents with their shards."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_and_reload(spark, stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
