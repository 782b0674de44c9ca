"""Judge documents by text rules and their hosts by how often documents fail them.

Hosts with few documents have noisy failure rates, so each rate is shrunk towards
the corpus by a beta prior fitted to all hosts. A host whose shrunk rate is too
high loses all its documents. All steps are built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.plans.common import write_and_reload

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED_PCT = 20
MOST_SYMBOLS_PCT = 10
MOST_DUP_LINES_PCT = 50
MOST_HOST_FAILURES = 0.6


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once a row, though the body uses it many times."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def without(text: Column, letters: str) -> Column:
    return F.translate(text, letters, "")


def split_words(text: Column) -> Column:
    """Words between ASCII white space."""
    return F.array_remove(F.split(F.translate(text, WHITE_SPACE, " " * 6), " "), "")


def covered_words(windows: Column, width: int) -> Column:
    """How many words lie in windows whose hash occurs twice or more; ``windows`` has one per start.

    Equal hashes are neighbours once sorted with their places. Each repeated
    window adds the words up to the next one, at most its own width.
    """
    def repeated(pairs: Column) -> Column:
        same = lambda i, j: F.get(pairs, i)["h"] == F.get(pairs, j)["h"]
        return F.sort_array(F.transform(
            F.filter(F.sequence(F.lit(0), F.size(pairs) - 1),
                     lambda i: F.coalesce(same(i, i - 1), F.lit(False))
                     | F.coalesce(same(i, i + 1), F.lit(False))),
            lambda i: F.get(pairs, i)["i"]))

    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    steps = lambda at: F.aggregate(
        at, F.struct(F.lit(-width).alias("last"), F.lit(0).alias("n")),
        lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(width), i - a["last"])).alias("n")),
        lambda a: a["n"])
    return let(let(pairs, repeated), steps)


def repeated_words(words: Column, width: int = WINDOW) -> Column:
    """Number of words inside runs of ``width`` words that the text holds twice or more."""
    def of_hashes(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - width),
                           lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(width)]))

    def of_windows(windows: Column) -> Column:
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
            covered_words(windows, width))

    return F.when(F.size(words) <= width, 0).otherwise(
        let(let(F.transform(words, lambda w: F.xxhash64(w)), of_hashes), of_windows))


def measure(docs: DataFrame, host: str) -> DataFrame:
    """Rule figures of each document row: doc_id, host and counts over its whole text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(without(line, WHITE_SPACE)) > 0)
    spare = F.length(without(text, WHITE_SPACE))
    figures = docs.select(
        "doc_id", F.col(f"`{host}`").alias("host"), spare.alias("word_chars"),
        (F.length(text) - F.length(without(text, SYMBOLS))).alias("n_symbols"),
        let(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(
            F.array_distinct(x))).alias("n_dup_lines"))).alias("lines"),
        let(split_words(text), lambda w: F.struct(F.size(w).alias("n_words"), repeated_words(w).alias(
            "n_repeat_words"))).alias("words"))
    return figures.select("doc_id", "host", *[F.col(c).cast("long").alias(c.split(".")[-1]) for c in (
        "words.n_words", "word_chars", "n_symbols", "lines.n_lines", "lines.n_dup_lines",
        "words.n_repeat_words")])


def host_verdicts(judged: DataFrame, most_failures: float = MOST_HOST_FAILURES) -> DataFrame:
    """Failure rate of each host, shrunk by a beta prior, and whether the host is rejected.

    The prior has the mean and the spread of the hosts' own rates, each host
    counted by its documents; a spread too small to tell from chance makes it strong.
    Documents without a host are left out.
    """
    hosts = (judged.where("host IS NOT NULL").groupBy("host")
             .agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("bad")))
    prior = (hosts.agg((F.sum("bad") / F.sum("n")).alias("mean"), F.sum("n").alias("docs"),
                       F.count("*").alias("hosts"),
                       F.sum(F.col("bad") * F.col("bad") / F.col("n")).alias("squares"))
             .withColumn("binomial", F.col("mean") * (1 - F.col("mean")))
             .withColumn("between", (F.col("squares") - F.col("docs") * F.col("mean") * F.col("mean")
                                     - (F.col("hosts") - 1) * F.col("binomial")) / F.col("docs"))
             .select("mean", F.when(F.col("between") > 1e-6 * F.col("binomial"), F.greatest(
                 F.lit(1.0), F.col("binomial") / F.col("between") - 1)).otherwise(1e6).alias("strength")))
    rate = (F.col("bad") + F.col("mean") * F.col("strength")) / (F.col("n") + F.col("strength"))
    # The prior is one row.
    return (hosts.join(F.broadcast(prior)).select("host", rate.alias("host_rate"))
            .withColumn("host_rejected", F.col("host_rate") > most_failures))


def judge_documents(docs: DataFrame, host: str = "source",
                    most_failures: float = MOST_HOST_FAILURES) -> DataFrame:
    """Figures and verdict of each row of ``docs`` (doc_id, text and a host column).

    ``base_failed``: under ten words, or over a fifth of the words repeated in
    runs of five. ``failed``: that, or too many symbols or repeated lines.
    ``kept``: the document did not fail and its host is not rejected. A null text
    is empty and fails; a document without a host is judged alone; repeated rows
    are judged each.
    """
    rules = {
        "base_failed": (F.col("n_words") < LEAST_WORDS)
        | (100 * F.col("n_repeat_words") > MOST_REPEATED_PCT * F.col("n_words")),
        "failed": F.col("base_failed")
        | (100 * F.col("n_symbols") > MOST_SYMBOLS_PCT * F.col("word_chars"))
        | (100 * F.col("n_dup_lines") > MOST_DUP_LINES_PCT * F.col("n_lines"))}
    judged = measure(docs, host)
    for name, rule in rules.items():
        judged = judged.withColumn(name, rule)
    judged = write_and_reload(docs.sparkSession, judged, "document-rules")
    # Written, so that Spark plans the join from its size: few hosts are broadcast, and no document moves to its host.
    verdicts = write_and_reload(docs.sparkSession, host_verdicts(judged, most_failures), "host-verdicts")
    return (judged.join(verdicts, "host", "left")
            .withColumn("kept", ~F.col("failed") & ~F.coalesce("host_rejected", F.lit(False))))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule figures of every document and whether it is kept."""
    judged = judge_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "host_rate")
