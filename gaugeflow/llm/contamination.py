"""Find benchmark passages in documents, with single words replaced or not.

Fixed masks pick some places of a window of words and ignore the others, so a
window with a replaced word still hashes alike under a mask that ignores its
place. Windows of documents are joined with those of the benchmark by hash, and
each hit is verified by comparing both texts word by word along its alignment.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from gaugeflow.llm.tokens import Words, hash_words, text_bytes, text_slices, windows

#: Places of a twelve-word window that count. In every stretch of twelve words or more of which
#: four fifths are equal, some mask meets equal words only.
MASKS = ((0, 1, 2, 3, 4, 5), (0, 1, 3, 6, 7, 9), (0, 2, 5, 6, 10, 11), (0, 4, 7, 8, 9, 11), (0, 1, 3, 4, 6, 8))
LEAST_WORDS = 12
LEAST_EQUAL = 0.8
BLOCK_BYTES = 16 << 20
HIT_SCHEMA = ("doc_id long, item_id long, doc_start long, item_start long, "
              "n_words long, n_equal long")


#: What parts words, and letters of scripts without spaces, which are words each.
BETWEEN_WORDS = r"[^\pL\pM\pN]+"
SINGLE_LETTERS = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"


def fold_case(texts: pa.Array) -> pa.Array:
    """Texts in a form that is the same for every way to write their letters, such as SS and the German sharp s."""
    return pa.array([t and t.upper().casefold() for t in texts.to_pylist()], pa.large_string())


def find_words(texts: pa.Array) -> Words:
    """Runs of letters and digits in texts, whatever their case and the punctuation around them."""
    parted = pc.replace_substring_regex(fold_case(texts), BETWEEN_WORDS, " ")
    return hash_words(*text_bytes(pc.replace_substring_regex(parted, SINGLE_LETTERS, r" \1 ")))


def _ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each ``low`` to below its ``high``, and the index of the range of each."""
    n = high - low
    owner = np.repeat(np.arange(len(n)), n)
    return owner, low[owner] + np.arange(len(owner)) - (np.cumsum(n) - n)[owner]


class WindowTable:
    """Places of the benchmark's windows under one mask, by hash and then by the hash of the window before."""

    def __init__(self, words: np.ndarray, owners: np.ndarray, mask: tuple[int, ...]):
        self.mask = mask
        keys = windows(words, mask)
        places = np.flatnonzero(owners[:len(keys)] == owners[mask[-1]:]) if len(keys) else np.zeros(0, np.int64)
        self.keys, rank = np.unique(keys[places], return_inverse=True)
        # The first window of a text has none before it; the last rank stands for that.
        before = np.full(len(places), len(self.keys))
        later = np.flatnonzero((np.diff(places, prepend=-2) == 1) & (owners[places] == owners[places - 1]))
        before[later] = rank[later - 1]
        pair = rank * (len(self.keys) + 1) + before
        order = np.argsort(pair, kind="stable")
        self.pairs, self.places = pair[order], places[order]
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.keys >> np.uint64(44)] = True

    def _rank(self, keys: np.ndarray) -> np.ndarray:
        """Rank of each hash among those of the table, -1 if it isn't there."""
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at, -1)

    def hits(self, hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of word places, in the documents and the benchmark, where windows begin to hash alike.

        Where the windows before hash alike too, the pair adds nothing: it lies on the
        same alignment. So a shared passage gives one pair, and a word repeated in
        both texts as many as there are alignments, not pairs of places.
        """
        own = windows(hashes, self.mask)
        at = np.flatnonzero(self.seen[own >> np.uint64(44)])
        at = at[owners[at] == owners[at + self.mask[-1]]]
        if not len(self.keys) or not len(at):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        rank = self._rank(own[at])
        at, rank = at[rank >= 0], rank[rank >= 0]
        before = np.where((at > 0) & (owners[at] == owners[at - 1]), self._rank(own[at - 1]), -1)
        step = len(self.keys) + 1
        low, high = np.searchsorted(self.pairs, rank * step), np.searchsorted(self.pairs, (rank + 1) * step)
        same = np.where(before >= 0, np.searchsorted(self.pairs, rank * step + before), high)
        after = np.where(before >= 0, np.searchsorted(self.pairs, rank * step + before, "right"), high)
        first, one = _ranges(low, same)
        second, two = _ranges(after, high)
        return np.concatenate([at[first], at[second]]), self.places[np.concatenate([one, two])]


class BenchmarkIndex:
    """Word and window hashes of a block of benchmark texts."""

    def __init__(self, ids: list, texts: list[str]):
        words = find_words(pa.array(texts, pa.string()))
        self.ids, self.words, self.offsets = ids, words.hashes, words.offsets
        self.tables = [WindowTable(self.words, words.owners(), mask) for mask in MASKS]


def best_run(equal: np.ndarray, least_words: int, least_equal: float) -> tuple[int, int]:
    """Start and end of the longest stretch of ``least_words`` or more of which the share ``least_equal`` is equal.

    Both are 0 where no stretch is. A stretch has that share if the sum of equal words
    less the share, taken from the first word on, is no lower at its end than at its start.
    """
    sums = np.concatenate([[0], np.cumsum(equal)]) - least_equal * np.arange(len(equal) + 1)
    # The first start with a sum as low as that of each end; the margin is for rounding.
    starts = np.searchsorted(-np.minimum.accumulate(sums), -sums - 1e-6)
    length = np.arange(len(sums)) - starts
    end = int(length.argmax())
    return (int(starts[end]), end) if length[end] >= max(least_words, 1) else (0, 0)


def _find(batches: Iterable[pa.RecordBatch], index: BenchmarkIndex, least_words: int,
          least_equal: float) -> Iterator[pa.RecordBatch]:
    for rows, _, _ in text_slices(batches):
        words = find_words(rows.column("text"))
        owners = words.owners()
        found: dict[tuple[int, int], tuple] = {}
        pairs = [np.stack(table.hits(words.hashes, owners)) for table in index.tables]
        here, there = np.concatenate(pairs, axis=1)
        items = np.searchsorted(index.offsets, there, "right") - 1
        # One check for each document, item and alignment.
        lines = np.unique(np.stack([owners[here], items, here - there]), axis=1)
        for doc, item, shift in lines.T.tolist():
            low = max(index.offsets[item], words.offsets[doc] - shift)
            high = min(index.offsets[item + 1], words.offsets[doc + 1] - shift)
            equal = words.hashes[low + shift:high + shift] == index.words[low:high]
            start, end = best_run(equal, least_words, least_equal)
            same = int(equal[start:end].sum())
            if end > start:
                run = (same, -(low + start + shift - words.offsets[doc]),
                       -(low + start - index.offsets[item]), end - start)
                found[doc, item] = max(run, found.get((doc, item), run))
        ids = rows.column("doc_id").to_pylist()
        hits = [(ids[doc], index.ids[item], -run[1], -run[2], run[3], run[0])
                for (doc, item), run in sorted(found.items())]
        yield pa.RecordBatch.from_arrays(
            [pa.array([int(h[k]) if h[k] is not None else None for h in hits], pa.int64())
             for k in range(6)],
            ["doc_id", "item_id", "doc_start", "item_start", "n_words", "n_equal"])


def _blocks(benchmark: DataFrame, limit: int) -> Iterator[tuple[list, list[str]]]:
    ids, texts, size = [], [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        if row["text"]:
            ids.append(row["item_id"])
            texts.append(row["text"])
            size += len(row["text"])
        if size >= limit:
            yield ids, texts
            ids, texts, size = [], [], 0
    yield ids, texts


def find_contamination(docs: DataFrame, benchmark: DataFrame, least_words: int = LEAST_WORDS,
                       least_equal: float = LEAST_EQUAL, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Documents (doc_id, text) that hold a passage of a benchmark item (item_id, text).

    Words are runs of letters and digits, compared without case; in scripts without
    spaces each letter is one. One row per document
    and item with an aligned stretch of at least ``least_words`` words of which
    the share ``least_equal`` is equal: where it starts in both, its length and
    the number of equal words. Of several stretches of one alignment the longest counts,
    of several alignments that with most equal words.
    Null and shorter texts match nothing. Rows that repeat are reported each.
    The benchmark is broadcast in blocks of bounded size; the documents are
    scanned once for each block and never shuffled.
    """
    context, found = docs.sparkSession.sparkContext, None
    for ids, texts in _blocks(benchmark, block_bytes):
        index = context.broadcast(BenchmarkIndex(ids, texts))
        part = docs.select("doc_id", "text").mapInArrow(
            lambda batches, index=index: _find(batches, index.value, least_words, least_equal),
            HIT_SCHEMA)
        found = part if found is None else found.unionByName(part)
    return found


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark passage found in the documents, one row per document and item."""
    return find_contamination(spark.read.parquet(f"{data_dir}/documents.parquet"),
                              spark.read.parquet(f"{data_dir}/benchmark.parquet"))
