"""Column functions: key routing, epoch ticks and saved-position text."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from tidelog.functions import epoch_micros, key_partition, split_state_entry, state_entry, tick


def test_key_partition_depends_on_the_exact_key_only(spark):
    df = spark.createDataFrame([("a",), ("a",), ("A",), (" a",), ("",), (None,)], "k string")
    got = [r.p for r in df.select(key_partition("k", 7).alias("p")).collect()]
    assert got[0] == got[1]
    assert all(p is None or 0 <= p < 7 for p in got)


def test_epoch_micros_and_ticks_read_timestamps_as_utc(spark):
    df = spark.createDataFrame(
        [(datetime(1970, 1, 1, 0, 0, 1),), (datetime(2026, 3, 2, 1, 0, 0),), (datetime(2026, 3, 2, 0, 59, 59, 999999),)],
        "ts timestamp_ntz",
    )
    rows = df.select(epoch_micros("ts").alias("us"), tick("ts", 3_600_000).alias("t")).collect()
    assert rows[0].us == 1_000_000
    assert rows[1].t == rows[2].t + 1
    assert rows[1].us % 3_600_000_000 == 0


def test_state_entries_parse_only_integer_pairs(spark):
    # Saved entries as a checkpoint list may hold them, including malformed ones.
    entries = ["3_1045", "0_-1", "-1_5", "03_4", "3_", "_5", "a_1", "3_4_5", " 3_4", None]
    df = spark.createDataFrame([(e,) for e in entries], "e string")
    part, offset = split_state_entry("e")
    got = [(r.p, r.o) for r in df.select(part.alias("p"), offset.alias("o")).collect()]
    assert got == [(3, 1045), (0, -1), (-1, 5), (3, 4)] + [(None, None)] * 6
    text = spark.range(1).select(state_entry(F.lit(3), F.lit(-1)).alias("s")).first().s
    assert text == "3_-1"
