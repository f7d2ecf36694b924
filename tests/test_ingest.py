"""Streaming writers: laws of the written tables, checked against brute-force statements."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from rowcompare import spark_rows
from tidelog.functions import key_partition
from tidelog.plans import ingest
from tidelog.sources.store import Store
from tidelog.table.writer import WriterConfigError

PAYLOAD = ["event_time", "source", "kind", "amount", "attrs", "tags", "origin"]


def expected_table(feed, n, listed):
    routed = feed.where("rec_key IS NOT NULL").withColumn("log_partition", key_partition("rec_key", n))
    w = Window.partitionBy("log_partition").orderBy("arrival_ts", "recv_seq")
    out = routed.withColumn("log_offset", F.row_number().over(w) - 1).withColumnRenamed("rec_key", "log_key")
    for c in PAYLOAD:
        if c not in listed:
            out = out.withColumn(c, F.lit(None).cast(out.schema[c].dataType))
    return out


def test_feed_to_lake_ingest_writes_each_accepted_row_once(spark, sf001):
    got = ingest.feed_to_lake_ingest(spark, sf001)
    feed = Store(sf001).feed(spark, "w_meter_main")
    expected = expected_table(feed, 8, ["event_time", "source", "kind", "amount", "attrs"])
    cols = got.columns
    assert spark_rows(got, cols) == spark_rows(expected.select(*cols), cols)


def test_bounded_run_writes_its_tail(spark, sf001):
    row = ingest.final_flush_on_stop(spark, sf001).collect()[0]
    assert row.n_accepted == row.n_written > 0


def test_invalid_writer_writes_nothing(spark, sf001):
    import pytest

    for writer in ["w_cart_zero", "w_meter_neg", "w_typo", "w_legacy"]:
        with pytest.raises(WriterConfigError):
            ingest.feed_to_lake_ingest(spark, sf001, writer_id=writer)


def test_concurrent_writers_keep_offsets_dense(spark, sf001):
    got = ingest.concurrent_writers_one_table(spark, sf001)
    feed = Store(sf001).feed(spark).where("writer_id IN ('w_meter_main', 'w_meter_edge')")
    accepted = feed.where("rec_key IS NOT NULL")
    assert got.count() == accepted.count()
    dense = got.groupBy("log_partition").agg(
        F.count("*").alias("n"), F.max("log_offset").alias("mx"), F.count_distinct("log_offset").alias("d")
    )
    assert dense.where("n != mx + 1 OR n != d").count() == 0
    routed = got.withColumn("p", key_partition("log_key", 8))
    assert routed.where("p != log_partition").count() == 0


def test_live_buffer_flushes_at_count_and_on_timer(spark, sf001):
    flushes = ingest.live_flush_wall_clock(spark, sf001).collect()
    accepted = Store(sf001).feed(spark, "w_cart").where("rec_key IS NOT NULL").count()
    assert sum(f.n_rows for f in flushes) == accepted
    assert all(f.n_rows <= 250 for f in flushes)
    assert all(f.n_rows == 250 for f in flushes if f.reason == "count")
    for p in {f.log_partition for f in flushes}:
        numbers = sorted(f.flush_no for f in flushes if f.log_partition == p)
        assert numbers == list(range(len(numbers)))
