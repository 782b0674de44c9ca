"""Tell a text's language by unigram models over the pieces of a public vocabulary.

A language gives every piece a probability. The probability of a word is the sum
over all ways to cut it into pieces, found by a forward pass; that of a text is the
product over its words. Piece probabilities are learned by expectation maximisation.
"""

from __future__ import annotations

import itertools
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.tokens import hash_words, span_hasher, text_bytes, text_slices
from gaugeflow.llm.training import bounded_sample, fold

VOCABULARY = "piece_bpe_32k.model"
MOST_TRAINING_ROWS = 3000
ROUNDS = 3
#: Bytes after which a run of letters goes on as another word: in a scored text, and in training, which few words reach.
LONGEST_WORD, LONGEST_TRAINING_WORD = 1024, 48
#: Probability of a byte that no piece covers.
RARE_BYTE = 1e-7
LETTER_BYTES = np.array([b >= 0x80 or chr(b).isalpha() for b in range(256)])
UNKNOWN = "und"


def read_pieces(path: str) -> list[str]:
    """Lower-cased letter pieces of a sentencepiece vocabulary file, without word-start marks."""
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).replace("▁", "").lower() for i in range(model.vocab_size())}
    return sorted(p for p in pieces if p.isalpha())


class PieceModel:
    """Piece probabilities for each language, and the sums over segmentations."""

    def __init__(self, pieces: list[str], languages: list[str]):
        data, at = text_bytes(pa.array(pieces, pa.string()))
        hashes = span_hasher(data)(at[:-1], at[1:])
        self.languages = languages
        self.longest = max(1, *np.diff(at)) if pieces else 1
        self.keys = np.sort(hashes)
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.keys >> np.uint64(44)] = True
        # The last row is a byte without a piece, the one before it no piece at all.
        self.chance = np.full((len(pieces) + 2, len(languages)), 1.0 / max(1, len(pieces)))
        self.chance[-2:] = [[0.0], [RARE_BYTE]]

    def lattice(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple]:
        """For words of falling length: end, piece length, number of words so long, piece of each."""
        spans, sizes = span_hasher(data), ends - starts
        for end in range(1, int(sizes[0]) + 1 if len(sizes) else 0):
            n = int(np.searchsorted(-sizes, -end, "right"))
            for size in range(1, min(end, self.longest) + 1):
                last = starts[:n] + end
                keys = spans(last - size, last)
                piece = np.full(n, len(self.keys))
                maybe = np.flatnonzero(self.seen[keys >> np.uint64(44)])
                place = np.minimum(np.searchsorted(self.keys, keys[maybe]), len(self.keys) - 1)
                known = self.keys[place] == keys[maybe]
                piece[maybe[known]] = place[known]
                if size == 1:
                    piece[piece == len(self.keys)] += 1
                some = np.flatnonzero(piece != len(self.keys))
                if len(some):
                    yield end, size, some, piece[some]

    def forward(self, longest: int, n: int, steps: Iterable[tuple]) -> np.ndarray:
        """Probability of each beginning of each word: [end, word, language]."""
        reach = np.zeros((longest + 1, n, len(self.languages)))
        reach[0] = 1
        for end, size, words, piece in steps:
            reach[end, words] += reach[end - size, words] * self.chance[piece]
        return reach

    def sum_cuts(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Log probability of words of falling length, over all ways to cut them.

        Only the beginnings that a piece can still follow are kept, and they are
        scaled up as they get less likely, so a word may be of any length.
        """
        sizes, kept = ends - starts, self.longest + 1
        reach = np.zeros((kept, len(starts), len(self.languages)))
        reach[0] = 1
        scale, total = np.zeros(reach.shape[1:]), np.zeros(reach.shape[1:])
        for end, steps in itertools.groupby(self.lattice(data, starts, ends), key=lambda step: step[0]):
            n = int(np.searchsorted(-sizes, -end, "right"))
            here = reach[end % kept, :n]
            here[:] = 0
            for _, size, words, piece in steps:
                here[words] += reach[(end - size) % kept, words] * self.chance[piece]
            done = slice(int(np.searchsorted(-sizes, -end)), n)
            total[done] = np.log(here[done]) + scale[done]
            if end % 8 == 0:
                top = reach[:, :n].max(axis=0)
                reach[:, :n] /= top
                scale[:n] += np.log(top)
        return total

    def word_scores(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Log probability of each word in each language."""
        scores = np.zeros((len(starts), len(self.languages)))
        order = np.argsort(starts - ends, kind="stable")
        for part in np.array_split(order, len(order) // 20_000 + 1):
            if len(part):
                scores[part] = self.sum_cuts(data, starts[part], ends[part])
        return scores

    def learn(self, words: list[str], counts: np.ndarray, rounds: int = ROUNDS) -> None:
        """Fit the piece probabilities to word counts: [word, language]."""
        data, at = text_bytes(pa.array(words, pa.string()))
        starts, ends, owners = _cut_words(data, at, LONGEST_TRAINING_WORD)
        counts, parts = counts[owners], []
        order = np.argsort(starts - ends, kind="stable")
        for part in np.array_split(order, len(order) // 20_000 + 1) if len(order) else ():
            parts.append((part, (ends - starts)[part], list(self.lattice(data, starts[part], ends[part]))))
        for _ in range(rounds):
            expected = np.full(self.chance.shape, 0.01)
            for part, sizes, steps in parts:
                reach = self.forward(int(sizes.max()), len(part), steps)
                rest = np.zeros_like(reach)
                rest[sizes, np.arange(len(part))] = counts[part] / reach[sizes, np.arange(len(part))]
                for end, size, own, piece in reversed(steps):
                    flow = rest[end, own] * self.chance[piece]
                    rest[end - size, own] += flow
                    np.add.at(expected, piece, flow * reach[end - size, own])
            self.chance[:-2] = expected[:-2] / expected[:-2].sum(axis=0)


def _cut_words(data: np.ndarray, at: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and text of all runs of letters; very long ones are cut between letters."""
    words = hash_words(data, at, LETTER_BYTES)
    parts = -(-(words.ends - words.starts) // longest)
    step = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = np.repeat(words.starts, parts) + step * longest
    for _ in range(3):  # A letter has up to three bytes after its first.
        starts -= (step > 0) & (data[starts] & 0xC0 == 0x80)
    last = np.append(step[1:] == 0, True)[:len(step)]
    return starts, np.where(last, np.repeat(words.ends, parts), np.roll(starts, -1)), np.repeat(words.owners(), parts)


def _predict(batches: Iterable[pa.RecordBatch], model: PieceModel) -> Iterator[pa.RecordBatch]:
    for rows, _, _ in text_slices(batches, limit=3 << 20):
        text = pc.fill_null(rows.column("text"), "")
        data, at = text_bytes(pc.utf8_lower(text))
        starts, ends, owners = _cut_words(data, at, LONGEST_WORD)
        _, first, word = np.unique(span_hasher(data)(starts, ends), return_index=True, return_inverse=True)
        scores = model.word_scores(data, starts[first], ends[first])
        total = np.stack([np.bincount(owners, column[word], rows.num_rows) for column in scores.T], axis=1)
        total -= total.max(axis=1, keepdims=True)
        share = np.exp(total) / np.exp(total).sum(axis=1, keepdims=True)
        best = share.argmax(axis=1)
        lettered = pc.match_substring_regex(text, r"\p{L}").to_numpy(zero_copy_only=False)
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"),
             pa.array([model.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered)], pa.string()),
             pa.array(np.where(lettered, share[np.arange(len(best)), best], 0.0))],
            ["doc_id", "lang_pred", "score"])


def train_language_model(labelled: DataFrame, vocabulary: str,
                         most_rows: int = MOST_TRAINING_ROWS) -> PieceModel:
    """Learn from rows (doc_id, text, lang) with a language; at most ``most_rows`` of them are read."""
    words = F.explode(F.split(F.lower("text"), r"[^\p{L}]+"))
    counts = (bounded_sample(labelled.where("lang IS NOT NULL AND text IS NOT NULL"), most_rows)
              .select("lang", words.alias("word")).where("word <> ''")
              .groupBy("word", "lang").count().toPandas())
    table = counts.pivot_table(index="word", columns="lang", values="count", aggfunc="sum", fill_value=0)
    model = PieceModel(read_pieces(vocabulary), list(table.columns))
    if len(table):
        model.learn(list(table.index), table.to_numpy(float))
    return model


def predict_language(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Likeliest language of each row of ``docs`` (doc_id, text) and its probability.

    The language is ``und``, with score 0, if the text is null or has no letter,
    or if no language was learned. Ties go to the first code in order. Only the
    text counts, and all of it.
    """
    if not model.languages:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _predict(batches, shared.value), "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Language of every document, learned from the labelled documents outside the held-out fold."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    model = train_language_model(docs.where(fold() != 0), vocabulary)
    return predict_language(docs, model).select("doc_id", (fold() == 0).alias("held_out"), "lang_pred", "score")
