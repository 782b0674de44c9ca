"""Web archives, vector codes and fill-in-the-middle texts, against plain versions. All rows are made up."""

import gzip
import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugeflow.llm import fill_in_middle, vector_codes, web_archives

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_rearranged(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k:k + 8], 16) for k in (0, 8, 16, 24))
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, None)))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return doc_id, len(units), "plain", None, None, text
    if h4 % 100 < 80:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_texts(spark):
    draw = random.Random(3)
    texts = [None, "", " ", "a", " a", "a ", "\n\t\x0b\x0c\r", "x <P> y", "<S", "a<", "one word two", "é 漢字 \U0001f600 \x00 z"] * 8
    texts += ["".join(draw.choices("ab é\n<>PSM漢", k=draw.randrange(60))) for _ in range(200)] + ["word " * 600_000]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(7, "twice the same", "x", 1)] * 2 + [(None, "no id", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n int")
    done = fill_in_middle.rearrange_texts(docs)
    got = done.withColumn("restored", fill_in_middle.restored_text()).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[5])
    assert sorted((tuple(r)[:6] for r in got), key=key) == sorted((plain_rearranged(r[0], r[1]) for r in rows), key=key)
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}
    originals = {i: t or "" for i, t in enumerate(texts)}
    assert all(r["restored"] == originals[r["doc_id"]] for r in got if r["doc_id"] not in (None, 7))
    assert fill_in_middle.rearrange_texts(docs.limit(0)).count() == 0


def plain_codes(vectors, parts, entries, rounds):
    """Codes, errors and codebooks by trying every entry; vectors in the order of their ids."""
    whole = np.floor(np.array(vectors, np.float32).astype(float) * 256).astype(np.int64)
    split = whole.reshape(len(whole), parts, -1)
    books = split[:entries].transpose(1, 0, 2).copy()
    for done in range(rounds + 1):
        distance = np.square(split[:, :, None] - books[None]).sum(-1)
        code = distance.argmin(-1)
        for part in range(parts if done < rounds else 0):
            for entry in set(code[:, part]):
                books[part, entry] = split[code[:, part] == entry, part].sum(0) // (code[:, part] == entry).sum()
    return ["".join(f"{c:02x}" for c in row) for row in code], distance.min(-1).sum(1).tolist(), books


@pytest.mark.parametrize("spread", [0.3, 0.01])
def test_vector_codes(spark, spread):
    draw = np.random.default_rng(5)
    # A small spread gives many equal parts and tied distances.
    vectors = draw.normal(0, spread, (300, 32)).astype(np.float32).tolist()
    vectors[20] = vectors[21] = vectors[3]
    odd = [None, [], [None] * 32, [float("nan")] * 32, [0.0] * 31 + [float("inf")]]
    rows = [(i, v, i % 3 or None, "x") for i, v in enumerate(vectors)] + [(-1 - i, v, 1, "x") for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, code string").repartition(5)
    codes, books = vector_codes.compress_vectors(df, parts=8, entries=16)
    got = sorted(codes.collect())
    code, error, expected = plain_codes(vectors, 8, 16, 2)
    assert [r["code"] for r in got] == code and [r["error"] for r in got] == error
    assert (books == expected).all()
    none, books = vector_codes.compress_vectors(df.where("vec_id < 0"), parts=8)
    assert none.count() == 0 and not books.size


def test_pivots_save_distances():
    draw = np.random.default_rng(6)
    parts, codebook = draw.integers(-100, 100, (500, 4)), draw.integers(-100, 100, (64, 4))
    pivots = vector_codes.far_pivots(codebook, 5)
    distance = vector_codes.squared(parts[:, None], codebook)
    entry, best, computed = vector_codes.nearest_entries(parts, vector_codes.squared(parts[:, None], pivots), codebook, pivots)
    assert (entry == distance.argmin(1)).all() and (best == distance.min(1)).all()
    assert computed < distance.size / 4


def test_archives_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archives, "STRETCH_BYTES", 3000)
    monkeypatch.setattr(web_archives, "FILE_BYTES", 9000)
    draw = random.Random(7)
    pages = {i: "".join(draw.choices("ab é\r\n漢<", k=draw.choice([0, 5, 150, 3000]))) for i in range(200)}
    pages |= {300: pages[4] + "x" * 100, 250: pages[4] + "x" * 100, 260: pages[4] + "x" * 100, -5: "short", 301: "short",
              2**62 + 5: "é漢" * 1_300_000, 302: None}
    rows = [(i, None if i == 9 else f"http://a.example/{i} \n", html, "x") for i, html in pages.items()]
    df = spark.createDataFrame(rows + [(None, None, "no id", "x")], "page_id long, url string, html string, data string").repartition(3)
    stretches = web_archives.write_archives(df, str(tmp_path / "archives"))
    chunks = web_archives.read_archives(stretches)
    payload = {}
    for row in chunks.orderBy("page_id", "chunk_no").collect():
        payload[row["page_id"]] = payload.get(row["page_id"], b"") + row["data"]
        assert row["digest_so_far"] == hashlib.sha256(payload[row["page_id"]]).hexdigest()
    last = {r["page_id"]: r for r in chunks.where("is_last").drop("data").collect()}
    assert len(last) == len(rows) + 1 and last[2**62 + 5]["chunk_no"] > 1
    first = {}
    for page_id, html in sorted(pages.items()):
        data = (html or "").encode()
        original = first.setdefault(data, page_id) if len(data) >= 100 else page_id
        row = last[page_id]
        assert row["payload_bytes"] == len(data) and row["payload_digest"] == hashlib.sha256(data).hexdigest()
        assert (row["record_type"], row["refers_to"]) == (("response", None) if original == page_id else ("revisit", original))
        assert payload[page_id] == (data if original == page_id else b"")
    assert last[260]["refers_to"] == 250 and last[9]["url"] is None and last[10]["url"] == "http://a.example/10%20%0A"
    assert web_archives.read_archives(web_archives.write_archives(df.limit(0), str(tmp_path / "none"))).count() == 0


def test_damaged_archives_are_noticed(spark, tmp_path):
    df = spark.createDataFrame([(1, "http://a.example", "one page")], "page_id long, url string, html string")
    web_archives.write_archives(df, str(tmp_path / "archives"))
    (path,) = (tmp_path / "archives").glob("*.warc.gz")
    changed = gzip.decompress(path.read_bytes()).replace(b"one page", b"two page")
    path.with_name("changed").write_bytes(gzip.compress(changed))
    with gzip.open(path.with_name("changed")) as stream, pytest.raises(ValueError):
        list(web_archives.read_record(stream))
