"""Score texts with a word-pair model kept in compact tries, one for each share of the words.

A trie's first level holds words, its second the words that follow each; both are
Elias-Fano sequences, the second relative to the context, with monotone pointers
from the first. Smoothed probabilities are quantised to a byte. The model grows with
the corpus, so it is never in one place: blocks of texts send each distinct pair
once to the trie that holds its first word and get counts and probabilities back.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.elias_fano import EliasFano
from gaugeflow.llm.tokens import hash_words, text_slices
from gaugeflow.llm.training import fold
from gaugeflow.plans.common import write_and_reload

BLOCK_BYTES = 2 << 20
BLOCKS_PER_TRIE = 4
DISCOUNT = 0.75
#: Words before the first and after the last of each text.
BEGIN, END = np.uint64(1), np.uint64(2)
#: A word with a larger share of a block's words is spread over this many tries.
HOT_SHARE, HOT_PARTS = 0.002, 32


def _read_blocks(batches: Iterable[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    """One row for each block of texts: its distinct words and every text's words as numbers into them."""
    for rows, data, at in text_slices(batches, limit=block_bytes):
        words = hash_words(data, at, lower=True)
        sizes = np.diff(words.offsets)
        firsts = words.offsets[:-1] + 2 * np.arange(len(sizes))
        stream = np.full(len(words.hashes) + 2 * len(sizes), END)
        stream[firsts] = BEGIN
        stream[np.arange(len(words.hashes)) + 2 * words.owners() + 1] = words.hashes
        vocabulary, numbers, counts = np.unique(stream, return_inverse=True, return_counts=True)
        hot = np.flatnonzero(counts > HOT_SHARE * len(stream))
        held = rows.column("held_out").to_numpy(zero_copy_only=False)
        yield pa.RecordBatch.from_arrays(
            [pa.array([uuid.uuid4().hex]), pa.array([rows.column("doc_id").to_pylist()], pa.list_(pa.int64())),
             pa.array([held.tolist()], pa.list_(pa.bool_())), pa.array([(sizes + 2).tolist()], pa.list_(pa.int64())),
             pa.array([vocabulary.tobytes()], pa.binary()), pa.array([numbers.astype(np.uint32).tobytes()], pa.binary()),
             pa.array([vocabulary[hot].view(np.int64).tolist()], pa.list_(pa.int64()))],
            ["block", "doc_ids", "held_out", "sizes", "vocabulary", "words", "hot"])


class Pairs:
    """Distinct word pairs of a block, sorted, and the trie that each belongs to.

    The last word of a text is paired with nothing, number 0 of the second words.
    """

    def __init__(self, row: dict, hot: np.ndarray, n_tries: int):
        self.vocabulary = np.frombuffer(row["vocabulary"], np.uint64)
        self.words = np.frombuffer(row["words"], np.uint32).astype(np.int64)
        self.sizes = np.array(row["sizes"], np.int64)
        self.learned = np.repeat(~np.array(row["held_out"], bool), self.sizes)
        follower = np.append(self.words[1:] + 1, 0)
        follower[np.cumsum(self.sizes) - 1] = 0
        keys, self.place = np.unique(self.words << 32 | follower, return_inverse=True)
        self.first, second = keys >> 32, keys & 0xFFFFFFFF
        short = np.append(np.uint64(0), self.vocabulary)[second]
        self.second = np.where(second > 0, (short >> np.uint64(32)) | np.uint64(1), 0).astype(np.uint32)
        self.counts = np.bincount(self.place, self.learned, len(keys)).astype(np.uint32)
        self.hot = np.isin(self.vocabulary, hot)
        home = self.vocabulary % np.uint64(n_tries)
        part = np.where(self.hot[self.first], self.second % HOT_PARTS, 0).astype(np.uint64)
        self.trie = ((home[self.first] + part) % np.uint64(n_tries)).astype(np.int64)
        self.home, self.n_tries = home.astype(np.int64), n_tries

    def requests(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each trie with the words to ask it for and the pairs, by place; hot words are asked of all their tries."""
        order = np.argsort(self.trie, kind="stable")
        cuts = np.searchsorted(self.trie[order], np.arange(self.n_tries + 1))
        spread = np.flatnonzero(self.hot)
        for trie in range(self.n_tries):
            pairs = order[cuts[trie]:cuts[trie + 1]]
            asked = spread[(trie - self.home[spread]) % self.n_tries < HOT_PARTS]
            words = np.union1d(self.first[pairs], asked)
            if len(words):
                yield trie, words, pairs


class PairTrie:
    """Counts, numbers of followers and smoothed pair probabilities of a share of the words."""

    def __init__(self, first: np.ndarray, second: np.ndarray, counts: np.ndarray):
        """From pairs in any order, repeats summed; second words are 32-bit hashes, 0 for none."""
        words, word = np.unique(first, return_inverse=True)
        keys, place = np.unique(word.astype(np.uint64) << np.uint64(32) | second, return_inverse=True)
        total = np.bincount(place, counts, len(keys))
        owner = (keys >> np.uint64(32)).astype(np.int64)
        self.counts = np.bincount(owner, total, len(words)).astype(np.int64)
        self.words, self.followers = EliasFano(words), EliasFano(keys)
        self.pointers = EliasFano(np.searchsorted(owner, np.arange(len(words) + 1)).astype(np.uint64))
        chance = (total - DISCOUNT) / self.counts[owner]
        # Even steps of the logarithm bound each token's error. Code 0 is left for pairs never seen.
        self.lowest = float(np.log(chance.min())) if len(chance) else 0.0
        self.step = max(-self.lowest, 1e-9) / 254
        self.codes = (np.rint((np.log(chance) - self.lowest) / self.step) + 1).astype(np.uint8)

    def look_up(self, words: np.ndarray, n_pairs: np.ndarray, second: np.ndarray) -> tuple:
        """Count and followers of each word, and the code of each pair's discounted probability."""
        node = self.words.find(words)
        known = np.flatnonzero(node >= 0)
        count, followers = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        count[known] = self.counts[node[known]]
        followers[known] = (self.pointers[node[known] + 1] - self.pointers[node[known]]).astype(np.int64)
        context = np.repeat(node, n_pairs)
        asked = np.flatnonzero(context >= 0)
        at = self.followers.find(context[asked].astype(np.uint64) << np.uint64(32) | second[asked])
        codes = np.zeros(len(second), np.uint8)
        codes[asked[at >= 0]] = self.codes[at[at >= 0]]
        return count, followers, codes


def decode(codes: np.ndarray, lowest: float) -> np.ndarray:
    """Probabilities of a trie's codes."""
    return np.where(codes > 0, np.exp(lowest + (codes.astype(float) - 1) * max(-lowest, 1e-9) / 254), 0.0)


def _ask(batches: Iterable[pa.RecordBatch], hot: np.ndarray, n_tries: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
            pairs = Pairs(row, hot, n_tries)
            for trie, words, own in pairs.requests():
                n = np.bincount(np.searchsorted(words, pairs.first[own]), minlength=len(words)).astype(np.uint32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([trie]), pa.array([row["block"]])] + [pa.array([x.tobytes()], pa.binary()) for x in (
                        pairs.vocabulary[words], n, pairs.second[own], pairs.counts[own])],
                    ["trie", "block", "first", "n", "second", "counts"])


def _answer(hot: np.ndarray):
    def answer(group: pa.Table) -> pa.Table:
        """Build one trie from what all blocks have learned and look up what each asks."""
        read = lambda name, kind: [np.frombuffer(x, kind) for x in group.column(name).to_pylist()]
        first, n, second, counts = read("first", np.uint64), read("n", np.uint32), read("second", np.uint32), read("counts", np.uint32)
        learned = [c > 0 for c in counts]
        trie = PairTrie(np.concatenate([np.repeat(w, k)[s] for w, k, s in zip(first, n, learned)]),
                        np.concatenate([x[s] for x, s in zip(second, learned)]),
                        np.concatenate([x[s] for x, s in zip(counts, learned)]))
        answers = [trie.look_up(*asked) for asked in zip(first, n, second)]
        words = trie.words[np.arange(trie.words.n)]
        own = trie.counts[~np.isin(words, np.append(hot, BEGIN))]
        hot_counts = trie.look_up(hot, np.zeros(len(hot), np.int64), np.zeros(0, np.uint32))[0]
        once = np.arange(len(answers)) == 0
        return pa.table({
            "block": group.column("block"), "trie": group.column("trie"),
            "counts": pa.array([a[0].tobytes() for a in answers], pa.binary()),
            "followers": pa.array([a[1].astype(np.uint32).tobytes() for a in answers], pa.binary()),
            "codes": pa.array([a[2].tobytes() for a in answers], pa.binary()),
            "lowest": np.full(len(answers), trie.lowest),
            "n_words": np.where(once, len(own), 0), "n_tokens": np.where(once, own.sum(), 0),
            "n_once": np.where(once, (own == 1).sum(), 0),
            "hot_counts": pa.array([hot_counts.tolist() if f else [] for f in once], pa.list_(pa.int64()))})
    return answer


def _score(hot: np.ndarray, n_tries: int, tokens: int, types: int, new_share: float):
    def score(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        """Sum the log probabilities of each text of a block."""
        row = blocks.to_pylist()[0]
        pairs = Pairs(row, hot, n_tries)
        count, followers = np.zeros(len(pairs.vocabulary), np.int64), np.zeros(len(pairs.vocabulary), np.int64)
        chance = np.zeros(len(pairs.first))
        given = {a["trie"]: a for a in answers.to_pylist()}
        for trie, words, own in pairs.requests():
            part = np.frombuffer(given[trie]["counts"], np.int64)
            count[words] += part
            followers[words] += np.frombuffer(given[trie]["followers"], np.uint32)
            # A trie knows its part of a hot word's pairs; its probabilities are relative to that part.
            chance[own] = (decode(np.frombuffer(given[trie]["codes"], np.uint8), given[trie]["lowest"])
                           * part[np.searchsorted(words, pairs.first[own])])
        follower = np.append(pairs.words[1:], 0)
        seen = np.maximum(count, 1)
        alone = np.where(count > 0, np.maximum(count * (1 - new_share) / max(tokens, 1), 1e-300), max(new_share, 1e-12))
        back_off = np.where(count > 0, DISCOUNT * followers / seen, 1.0)
        both = (chance / seen[pairs.first])[pairs.place] + back_off[pairs.words] * alone[follower]
        base = np.log10((count + 0.5) / (tokens + 0.5 * (types + 1)))
        ends = np.cumsum(pairs.sizes)
        starts = ends - pairs.sizes
        # A text's words and its end are tokens; what stands before them is not.
        add = lambda x: np.add.reduceat(x, starts)
        inner = np.ones(len(pairs.words), bool)
        inner[starts] = False
        last = np.ones(len(pairs.words), bool)
        last[ends - 1] = False
        return pa.table({
            "doc_id": pa.array(row["doc_ids"], pa.int64()), "held_out": pa.array(row["held_out"], pa.bool_()),
            "n_tokens": pairs.sizes - 1, "n_known": add(((count > 0)[pairs.words] & inner).astype(np.int64)),
            "train_tokens": np.full(len(starts), tokens), "base_score": add(np.where(inner, base[pairs.words], 0)),
            "score": add(np.where(last, np.log10(both), 0))})
    return score


def score_texts(docs: DataFrame, held_out: Column, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Log10 probability of each row of ``docs`` (doc_id, text), learned from the rows not held out.

    Tokens are the words between ASCII white space, A-Z lower-cased, and the end
    of the text. ``base_score`` is that of single words with half a count added;
    all words never seen count as one. ``n_known`` tokens were seen. A null or
    empty text is its end alone; repeated rows are learned and scored each.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    blocks = write_and_reload(spark, texts.mapInArrow(
        lambda batches: _read_blocks(batches, block_bytes),
        "block string, doc_ids array<long>, held_out array<boolean>, sizes array<long>, "
        "vocabulary binary, words binary, hot array<long>"), "word-blocks")
    n_tries = -(-blocks.count() // BLOCKS_PER_TRIE)
    if not n_tries:
        return spark.createDataFrame([], "doc_id long, held_out boolean, n_tokens long, n_known long, "
                                         "train_tokens long, base_score double, score double")
    # Words hot in a tenth of all blocks; as each is hot there, they are at most ten times 1 / HOT_SHARE.
    often = (blocks.select(F.explode("hot").alias("word")).groupBy("word").count()
             .where(F.col("count") >= 0.1 * BLOCKS_PER_TRIE * (n_tries - 1)).collect()) if n_tries > 1 else []
    hot = np.sort(np.array([r["word"] for r in often], np.int64).view(np.uint64))
    asked = blocks.drop("hot", "doc_ids").mapInArrow(
        lambda batches: _ask(batches, hot, n_tries),
        "trie long, block string, first binary, n binary, second binary, counts binary")
    answers = write_and_reload(spark, asked.groupBy("trie").applyInArrow(
        _answer(hot), "block string, trie long, counts binary, followers binary, codes binary, "
                      "lowest double, n_words long, n_tokens long, n_once long, hot_counts array<long>"), "word-answers")
    sums = answers.agg(*[F.sum(c).alias(c) for c in ("n_words", "n_tokens", "n_once")]).first()
    hot_counts = [r["n"] for r in answers.select(F.posexplode("hot_counts").alias("i", "n")).groupBy("i").agg(
        F.sum("n").alias("n")).orderBy("i").collect()]
    hot_words = [n for word, n in zip(hot, hot_counts) if word != BEGIN and n]
    tokens, types = int(sums["n_tokens"]) + sum(hot_words), int(sums["n_words"]) + len(hot_words)
    # Words seen once tell how often the next word is a new one.
    new_share = (int(sums["n_once"]) + hot_words.count(1) + 0.5) / (tokens + 1)
    return (blocks.drop("hot").groupBy("block").cogroup(
        answers.select("block", "trie", "counts", "followers", "codes", "lowest").groupBy("block"))
        .applyInArrow(_score(hot, n_tries, tokens, types, new_share),
                      "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                      "base_score double, score double"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document, learned from those outside the held-out fold."""
    return score_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), fold() == 1)
