"""Update logs: each key's latest batch counts, all of its rows and no others."""

from __future__ import annotations

from gaugeflow.streaming.update_log import read_latest, write_updates

SCHEMA = "site_no STRING, part INT, value DOUBLE"


def test_latest_batch_of_each_key(spark, tmp_path):
    log = str(tmp_path / "log")

    def current(upto=None):
        return sorted((tuple(r) for r in read_latest(spark, log, SCHEMA, ("site_no",), upto).collect()), key=str)

    assert current() == []
    write = write_updates(log)
    batches = [[("W1", 1, 1.0), ("W1", 2, 2.0), ("W2", 1, 5.0)], [("W1", 1, 3.0), (None, 1, 7.0)]]
    for batch_id, rows in enumerate(batches):
        write(spark.createDataFrame(rows, SCHEMA).coalesce(1), batch_id)
    want = [("W1", 1, 3.0), ("W2", 1, 5.0)]
    assert [r for r in current() if r[0]] == want
    write(spark.createDataFrame(batches[1], SCHEMA), 1)  # a replayed batch replaces itself
    assert [r for r in current() if r[0]] == want
    assert current(0) == sorted(batches[0])
