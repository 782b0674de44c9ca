"""Operators on small made-up documents, against brute-force versions."""

import collections
import itertools
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugeflow.llm import contamination, host_rules, mixing, near_duplicates, sharding
from gaugeflow.llm.elias_fano import EliasFano
from gaugeflow.llm.language_model import score_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, copies int, host string"


def made_up_text(draw, n, words=400):
    return " ".join(f"w{draw.randrange(words)}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Random words, exact and near copies, empty and odd texts, and columns whose names operators use too."""
    draw = random.Random(4)
    texts = [made_up_text(draw, draw.choice([3, 12, 60, 200])) for _ in range(120)]
    for i in range(30):
        words = texts[i].split()
        words[len(words) // 2] = "changed"
        texts += [texts[i], " ".join(words)]
    texts += [None, None, "", " \n\t", "one", "one", "one two", "a b  ", made_up_text(draw, 9000),
              "same line here\n" * 40, "x y " * 300, "# * $ " * 40]
    return spark.createDataFrame([(i, t, "en", None if i % 7 == 0 else f"s{i % 5}", 0, "old", 1, "h")
                                  for i, t in enumerate(texts)], SCHEMA).repartition(3).cache()


def test_lookup_table_is_even_and_moves_few_slots():
    names = sharding.shard_names(20)
    full, fewer = sharding.lookup_table(names, 997), sharding.lookup_table(names[:-1], 997)
    counts = np.bincount(full)
    assert counts.max() - counts.min() <= 1
    stayed = full != 19
    assert (full[stayed] == fewer[stayed]).mean() > 0.8
    with pytest.raises(ValueError):
        sharding.lookup_table(names, 1000)


def test_equal_keys_share_a_shard_and_null_keys_spread(spark):
    df = spark.createDataFrame([(i % 10 if i < 50 else None, i, "x") for i in range(250)], "k int, slot int, shard string")
    placed = sharding.assign_shards(df, ["k"], sharding.shard_names(8), 97)
    assert sorted(placed.columns) == sorted(df.columns) and placed.count() == 250
    assert placed.where("k IS NOT NULL").groupBy("k").agg(F.countDistinct("shard").alias("n")).where("n > 1").isEmpty()
    assert placed.where("k IS NULL").select("shard").distinct().count() == 8
    assert sharding.assign_shards(df.limit(0), ["k"], ["only"]).isEmpty()


def test_mix_comes_near_its_targets(docs):
    rows = mixing.taken_words(*mixing.mix_documents(docs)).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(rows) == docs.count()
    taken, target = collections.Counter(), {}
    for r in rows:
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    total = sum(r["size"] for r in rows)
    assert sum(target.values()) == pytest.approx(total)
    assert all(abs(taken[s] - target[s]) < 0.01 * total for s in target)
    assert sorted(rows) == sorted(mixing.taken_words(*mixing.mix_documents(docs.repartition(7))).join(
        docs.select("doc_id", "source"), "doc_id").collect())


def test_targets_stop_at_three_times_a_source():
    assert mixing.target_sizes([10, 1000, 1000], [100, 1, 1]) == [30, 990, 990]
    assert mixing.target_sizes([0, 5], [1, 1]) == [0, 5]
    assert mixing.target_sizes([], []) == []


def test_mixed_documents_keep_their_columns(docs):
    mixed = mixing.repeat_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 3
    assert mixing.repeat_documents(docs.limit(0)).isEmpty()


def test_near_duplicates_equal_brute_force(docs):
    sets = {}
    for i, text in docs.select("doc_id", "text").collect():
        words = WORD.findall(text or "")
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root, links = {i: i for i in sets}, collections.Counter()
    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                links[i] += 1
                links[j] += 1
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = {k: new if r == old else r for k, r in root.items()}
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in near_duplicates.group_near_duplicates(docs).collect()}
    assert got == {i: (root[i], links[i]) for i in sets}
    assert near_duplicates.group_near_duplicates(docs.limit(0)).isEmpty()


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 20)
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", 10)
    draw = random.Random(1)
    words = made_up_text(draw, 300).split()
    copies = [" ".join(words[:i] + ["new"] + words[i + 1:]) for i in range(5, 295, 4)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(copies)], "doc_id long, text string")
    rows = near_duplicates.group_near_duplicates(df).collect()
    assert {r["class_id"] for r in rows} == {0} and {r["n_links"] for r in rows} == {len(copies) - 1}


def test_passages_are_found_despite_replaced_words(spark):
    draw = random.Random(2)
    items = [made_up_text(draw, 40, 9999) for _ in range(20)]
    texts = []
    for i, item in enumerate(items):
        words = item.upper().split() if i % 2 else item.split()
        for k in range(i % 5, 40, 9):
            words[k] = "other"
        texts.append(f"{made_up_text(draw, 50)}, {'; '.join(words)}! {made_up_text(draw, 50)}")
    texts += [made_up_text(draw, 500), None, "", "short"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)) + [(90, None), (91, "")], "item_id long, text string")
    for block in (1 << 20, 500):
        found = contamination.find_contamination(df, benchmark, block_bytes=block).collect()
        assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(i, i) for i in range(20)]
        assert all(r["n_equal"] >= 0.8 * r["n_words"] for r in found)
    assert contamination.find_contamination(df, benchmark.limit(0)).isEmpty()


def test_passages_are_found_in_capitals_of_any_letters(spark):
    items = ["él señor über straße été λόγος ciónñ año größe où ação çok naïve", "ÉTÉ ÑANDÚ ÖL ÄRA ÜBEL ÇA ÎLE ÔTÉ ÀME ÈRE ÊTRE ŒUVRE"]
    texts = [items[0].upper(), items[1].lower(), items[0].title()]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = contamination.find_contamination(df, benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"], r["n_equal"]) for r in found) == [(0, 0, 13), (1, 1, 12), (2, 0, 13)]


def test_short_passages_are_found_with_any_fifth_of_their_words_replaced(spark):
    texts, items, pairs = [], [], []
    for n in (12, 13, 15, 16):
        item = [f"item{n}word{k}" for k in range(n)]
        for places in itertools.chain.from_iterable(itertools.combinations(range(n), k) for k in range(1, n // 5 + 1)):
            pairs.append((len(texts), len(items)))
            texts.append("before " + " ".join("new" if k in places else w for k, w in enumerate(item)) + " after")
        items.append(" ".join(item))
    texts += [" ".join(items[0].split()[:9] + ["new"] * 9), " ".join(items[0].split()[:11])]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = contamination.find_contamination(df, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == pairs


def test_passages_are_found_in_scripts_without_spaces_and_with_other_quotes(spark):
    items = ["下列哪一项是光合作用的主要产物请选择正确答案", "“It’s the one” said nobody – that we knew of on any such day…", "ประเทศไทยมีกี่จังหวัดในปัจจุบันนี้"]
    texts = [f"题目：{items[0]}。", '"It\'s the one" said nobody - that we knew of on any such day...', f"x {items[2]} y", "光合作用的主要产物"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert sorted(r[:2] for r in contamination.find_contamination(df, benchmark).collect()) == [(0, 0), (1, 1), (2, 2)]


def test_windows_begin_to_match_once_on_every_alignment():
    draw = np.random.default_rng(9)
    for words in (1, 2, 5, 50):
        benchmark, docs = (draw.integers(0, words, n).astype(np.uint64) for n in (90, 200))
        sides = [(benchmark, np.repeat([0, 1, 2], 30)), (docs, np.repeat([0, 1], 100))]
        for mask in contamination.MASKS:
            table = contamination.WindowTable(*sides[0], mask)
            here, there = table.hits(*sides[1])
            keys = [{i: tuple(w[i + k] for k in mask) for i in range(len(w) - mask[-1]) if owner[i] == owner[i + mask[-1]]}
                    for w, owner in sides]
            every = {(i, j) for j, b in keys[0].items() for i, d in keys[1].items() if b == d}
            began = {(i, j) for i, j in every if (i - 1, j - 1) not in every or i % 100 == 0 or j % 30 == 0}
            assert sorted(zip(here.tolist(), there.tolist())) == sorted(began)


def test_longest_stretch_equals_brute_force():
    draw = np.random.default_rng(3)
    for _ in range(300):
        equal = draw.random(draw.integers(0, 40)) < draw.choice([0.5, 0.75, 0.9])
        fit = [j - i for i in range(len(equal)) for j in range(i + 12, len(equal) + 1) if 5 * equal[i:j].sum() >= 4 * (j - i)]
        start, end = contamination.best_run(equal, 12, 0.8)
        assert end - start == max(fit, default=0) and 5 * equal[start:end].sum() >= 4 * (end - start)


def test_rule_figures_equal_brute_force(docs):
    for r in host_rules.judge_documents(docs).join(docs.select("doc_id", "text"), "doc_id").collect():
        text = r["text"] or ""
        words, seen, repeated = WORD.findall(text), set(), 0
        runs = collections.Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for k in range(5)}
        for line in text.split("\n"):
            if WORD.search(line):
                repeated += line in seen
                seen.add(line)
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), repeated, len(covered))
        assert r["n_symbols"] == sum(c in "#*$%&|<>" for c in text)
        assert not (r["base_failed"] and r["kept"])


def test_bad_hosts_lose_their_documents_and_small_ones_are_shrunk(spark):
    rows = [("bad", i, i < 190) for i in range(200)] + [("good", i, i < 10) for i in range(900)] + [("tiny", 0, True)]
    judged = spark.createDataFrame(rows + [(None, 0, True)], "host string, doc_id int, failed boolean")
    verdict = {r["host"]: r for r in host_rules.host_verdicts(judged).collect()}
    assert verdict["bad"]["host_rejected"] and not verdict["good"]["host_rejected"]
    assert verdict["tiny"]["host_rate"] < 1 and None not in verdict


def test_elias_fano_finds_what_it_holds():
    draw = np.random.default_rng(0)
    for n, top in ((0, 1), (1, 2**64 - 1), (1000, 2**64 - 1), (3000, 5000), (20000, 2**40)):
        values = np.unique(draw.integers(0, top, n, dtype=np.uint64))
        asked = np.concatenate([values, draw.integers(0, top, 300, dtype=np.uint64), np.array([0, top], np.uint64)])
        sequence = EliasFano(values)
        assert (sequence[np.arange(len(values))] == values).all()
        assert (sequence.successor(asked) == np.searchsorted(values, asked)).all()
        assert ((sequence.find(asked) >= 0) == np.isin(asked, values)).all()


@pytest.mark.parametrize("block_bytes", [1 << 20, 1500])
def test_language_model_scores(docs, block_bytes):
    rows = score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, block_bytes).collect()
    tokens = {i: [w.lower() for w in WORD.findall(t or "")] + ["\n"] for i, t in docs.select("doc_id", "text").collect()}
    counts = collections.Counter(w for i, t in tokens.items() if zlib.crc32(str(i).encode()) % 5 != 1 for w in t)
    n, v = sum(counts.values()), len(counts)
    pairs, after = collections.Counter(), collections.Counter()
    for i, t in tokens.items():
        if zlib.crc32(str(i).encode()) % 5 != 1:
            pairs.update(zip([None, *t], t))
    before = collections.Counter(a for a, _ in pairs.elements())
    after.update(a for a, _ in pairs)
    new = (sum(c == 1 for c in counts.values()) + 0.5) / (n + 1)
    assert len(rows) == len(tokens)
    for r in rows:
        text, score = tokens[r["doc_id"]], 0.0
        for a, b in zip([None, *text], text):
            alone = counts[b] * (1 - new) / n if counts[b] else new
            total = before[a]
            score += math.log10((max(pairs[a, b] - 0.75, 0) + 0.75 * after[a] * alone) / total if total else alone)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(text), sum(counts[w] > 0 for w in text), n)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in text))
        assert r["score"] == pytest.approx(score, abs=0.01 * len(text) + 1e-6)  # Half a step of the codes.
