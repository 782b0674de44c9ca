"""The corpus pipeline's stages on rows without ids, with repeated ids and with repeated rows. All texts are made up."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    draw = random.Random(31)
    text = lambda n=60: " ".join("".join(draw.choices("abcdefghij", k=7)) for _ in range(n))
    clean = [text() for _ in range(40)]
    item = text(30)
    rows = {"clean": [(None if i < 5 else i // 2, t) for i, t in enumerate(clean)],
            "bad": [(None, "too short"), (7, "one two three"), (8, None)],
            "twice": [(None, clean[0]), (11, clean[11] + " end")] + [(90, "same " + clean[1][:300])] * 3,
            "leaked": [(None, f"{text()} {item} {text()}"), (7, f"{item} {text()}")]}
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, {kind: [(i, t, "en", f"host{k % 2}", 0) for k, (i, t) in enumerate(found)] for kind, found in rows.items()}


def kept(spark, corpus, stage, *kinds):
    folder, rows = corpus
    docs = spark.createDataFrame([r for kind in kinds for r in rows[kind]], SCHEMA).repartition(3)
    got = stage(spark, docs, folder)
    assert got.columns[:5] == docs.columns
    assert stage(spark, docs.limit(0), folder).isEmpty()
    return sorted(((r["doc_id"], r["text"]) for r in got.collect()), key=str)


def pairs(*rows):
    return sorted(((r[0], r[1]) for r in rows), key=str)


def test_rules_judge_each_row(spark, corpus):
    assert kept(spark, corpus, corpus_pipeline.pass_quality_rules, "clean", "bad") == pairs(*corpus[1]["clean"])


def test_one_row_of_each_group_stays(spark, corpus):
    texts = [t for _, t in kept(spark, corpus, corpus_pipeline.drop_near_duplicates, "clean", "twice")]
    clean = [r[1] for r in corpus[1]["clean"]]
    assert len(texts) == len(clean) + 1 and texts.count(clean[0]) == 1
    assert sum(t.startswith(clean[11]) for t in texts) == 1 and sum(t.startswith("same ") for t in texts) == 1


def test_only_rows_with_passages_go(spark, corpus):
    assert kept(spark, corpus, corpus_pipeline.drop_contaminated, "clean", "leaked") == pairs(*corpus[1]["clean"])


def test_mix_and_shards_lose_no_id(spark, corpus):
    mixed = kept(spark, corpus, corpus_pipeline.mix_sources, "clean")
    assert set(mixed) <= set(pairs(*corpus[1]["clean"])) and {i for i, _ in mixed} > {None}
    assert kept(spark, corpus, corpus_pipeline.place_on_shards, "clean") == pairs(*corpus[1]["clean"])


def test_whole_pipeline(spark, corpus):
    folder, rows = corpus
    spark.createDataFrame([r for kind in rows.values() for r in kind], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    got = corpus_pipeline.run(spark, folder)
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard"] and got.count() > 20
