"""Zipped logger exports read back line by line, against the text written."""

from __future__ import annotations

import zipfile

from pyspark.sql import types as T

from gaugeflow.sources.zipped import scan_stage_archives, scan_zipped_csv

COLUMNS = T.StructType([
    T.StructField("date_text", T.StringType()),
    T.StructField("point", T.DoubleType()),
    T.StructField("qual", T.IntegerType()),
    T.StructField("remark", T.StringType()),
])


def _archive(path, member, lines):
    with zipfile.ZipFile(path, "w", compression=zipfile.ZIP_DEFLATED) as z:
        z.writestr(member, "\n".join(lines) + "\n")


def test_preamble_unnamed_columns_and_chunks(spark, tmp_path):
    # Made-up logger exports: two preamble lines, a header whose last column has no name.
    body = [f"1/{d}/2001 {h}:00:00,{d + h / 10},{h % 3}," for d in range(1, 4) for h in range(3)]
    body[4] = '1/2/2001 1:00:00,,1,"two\nlines"'
    body[5] = "1/2/2001 2:00:00,abc,x,kept"
    _archive(tmp_path / "W1.zip", "w1.csv", ["Logger export", "Site W1", "Date,Point,Qual,"] + body)
    _archive(tmp_path / "W2.zip", "w2.csv", ["Logger export", "Site W2", "Date,Point,Qual,",
                                             "3/1/2001 0:00:00,5.5,0,"])
    for chunk in (2, 1000):
        rows = scan_zipped_csv(spark, str(tmp_path / "*.zip"), COLUMNS, skip_lines=2,
                               chunk_lines=chunk).collect()
        w1 = sorted((r for r in rows if r.path.endswith("W1.zip")), key=lambda r: r.line_no)
        assert [r.line_no for r in w1] == list(range(1, 10))
        assert w1[0].date_text == "1/1/2001 0:00:00" and w1[0].point == 1.0 and w1[0].qual == 0
        assert w1[0].remark is None
        assert (w1[4].point, w1[4].qual, w1[4].remark) == (None, 1, "two\nlines")
        assert (w1[5].point, w1[5].qual, w1[5].remark) == (None, None, "kept")
        assert w1[8].date_text == "1/3/2001 2:00:00" and w1[8].point == 3.2
        assert len(rows) == 10


def test_stage_rows_take_the_weir_from_the_path(spark, tmp_path):
    _archive(tmp_path / "weir_A7.zip", "a.csv", ["x", "y", "Date,Point,Qual,",
                                                 "1/1/2001 0:00:00,1.5,0,ok"])
    got = scan_stage_archives(spark, str(tmp_path / "*.zip"), r"weir_([A-Z0-9]+)\.zip").collect()
    assert [tuple(r) for r in got] == [("A7", "1/1/2001 0:00:00", 1.5, 0, "ok")]
