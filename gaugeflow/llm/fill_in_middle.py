"""Rearrange texts so that a language model learns to fill in their middle.

A text is cut into units, words with the white space before them, and two cuts make a
prefix, a middle and a suffix of it. The pieces are written in another order behind
markers: prefix, suffix, middle ("psm") or suffix, prefix, middle ("spm"). All steps on
the units are column operations on Arrow arrays, one block of texts at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.tokens import text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 42
#: Of 100 texts so many are rearranged, and of 100 rearranged ones so many put the suffix first.
REARRANGED, SUFFIX_FIRST = 50, 80
PLAIN, PSM, SPM = "plain", "psm", "spm"

#: A word with the white space before it. White space at the end of a text is a unit of its own.
WORD_UNIT = r"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+)"
#: Ends a unit; this byte is in no UTF-8 text.
UNIT_END = b"\xff"
NOTHING = pa.scalar(b"", pa.large_binary())
OUTPUT_SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def draws(seed: int, key: str = "doc_id", n: int = 4) -> list[Column]:
    """``n`` numbers from 0 to 2**32 - 1 that depend on the seed and the row's key only; a null key counts as no text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(n)]


def split_units(texts: pa.Array) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Units of all texts in order, the place of the text that each belongs to, and the number of units of each text."""
    ended = pc.replace_substring_regex(texts, pattern=WORD_UNIT, replacement=rb"\1" + UNIT_END)
    lists = pc.split_pattern(ended, pattern=UNIT_END)
    units, parents = pc.list_flatten(lists), pc.list_parent_indices(lists)
    filled = pc.greater(pc.binary_length(units), 0)
    units, parents = units.filter(filled), parents.filter(filled)
    return units, parents, np.bincount(parents, minlength=len(texts))


def join_units(units: pa.Array, parents: pa.Array, chosen: pa.Array, n_texts: int) -> pa.Array:
    """For each text, its chosen units joined to one piece."""
    counts = np.bincount(parents.filter(chosen), minlength=n_texts)
    offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, units.filter(chosen)), NOTHING)


def _rearrange(batches: Iterable[pa.RecordBatch], rearranged: int, suffix_first: int) -> Iterator[pa.RecordBatch]:
    for rows, _, _ in text_slices(batches):
        text = pc.fill_null(rows.column("text"), "").cast(pa.large_binary())
        units, parents, n = split_units(text)
        cuts = np.sort([rows.column(h).to_numpy() % (n + 1) for h in ("h1", "h2")], axis=0)
        ordinal = np.arange(len(units)) - np.repeat(np.cumsum(n) - n, n)
        role = pa.array((ordinal >= np.repeat(cuts[0], n)).astype(np.int8) + (ordinal >= np.repeat(cuts[1], n)))
        prefix, middle, suffix = (join_units(units, parents, pc.equal(role, k), rows.num_rows) for k in range(3))

        marked = [pc.match_substring(text, mark) for mark in (PREFIX, SUFFIX, MIDDLE)]
        plain = pc.or_(pc.or_(pc.equal(pc.binary_length(text), 0), pc.greater_equal(rows.column("r3"), rearranged)),
                       pc.or_(pc.or_(*marked[:2]), marked[2]))
        form = pc.if_else(plain, PLAIN, pc.if_else(pc.less(rows.column("r4"), suffix_first), SPM, PSM))
        p, s, m = (pa.scalar(mark.encode(), pa.large_binary()) for mark in (PREFIX, SUFFIX, MIDDLE))
        output = pc.if_else(plain, text, pc.if_else(
            pc.equal(form, SPM), pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, NOTHING),
            pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, NOTHING)))
        none = pa.scalar(None, pa.int64())
        lengths = [pc.if_else(plain, none, pc.utf8_length(piece.cast(pa.large_string())).cast(pa.int64()))
                   for piece in (prefix, middle)]
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array(n, pa.int64()), form, *lengths, output.cast(pa.string())],
            ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def rearrange_texts(docs: DataFrame, seed: int = SEED, rearranged: int = REARRANGED,
                    suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """Fill-in-the-middle form of each row of ``docs`` (doc_id, text); other columns don't matter.

    Returns doc_id, n (units), form, prefix_chars, middle_chars (code points, null if
    plain) and output. A text stays plain if it is null, empty or holds a marker. The
    choices depend on the seed and the doc_id only, so repeated rows and reruns agree.
    """
    h = draws(seed)
    chosen = docs.select("doc_id", "text", h[0].alias("h1"), h[1].alias("h2"), (h[2] % 100).alias("r3"), (h[3] % 100).alias("r4"))
    return chosen.mapInArrow(lambda batches: _rearrange(batches, rearranged, suffix_first), OUTPUT_SCHEMA)


def restored_text(output: str = "output", form: str = "form") -> Column:
    """The original text, from its rearranged form."""
    pieces = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(F.col(form) == PSM, F.concat(pieces[1], pieces[3], pieces[2]))
            .when(F.col(form) == SPM, F.concat(pieces[2], pieces[3], pieces[1]))
            .otherwise(F.col(output)))


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and digests of the rearranged text of every document, and of the text restored from it."""
    done = rearrange_texts(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return done.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored_text(), 256).alias("restored_sha256"))
