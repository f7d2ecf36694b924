"""Batch writes: each job against a brute-force statement of its result."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rowcompare import spark_rows
from tidelog.functions import key_partition
from tidelog.plans import writes
from tidelog.sources.store import Store
from tidelog.table.append import AppendError


def brute_force_addresses(df, key_col, n, order):
    """Partition by key hash and number rows per partition with a plain window."""
    routed = df.withColumn("log_partition", key_partition(key_col, n))
    w = Window.partitionBy("log_partition").orderBy(*order)
    return routed.withColumn("log_offset", F.row_number().over(w) - 1)


def assert_same(df, expected):
    cols = df.columns
    assert spark_rows(df, cols) == spark_rows(expected.select(*cols), cols)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_batch_append_addresses_follow_key_and_arrival(spark, data_root, which):
    folder = f"{data_root}/{which}"
    got = writes.batch_append(spark, folder)
    feed = Store(folder).feed(spark, "w_alerts").where("rec_key IS NOT NULL")
    expected = brute_force_addresses(feed, "rec_key", 32, ["arrival_ts", "recv_seq"])
    assert_same(got, expected.withColumnRenamed("rec_key", "log_key"))


def test_insert_columns_fills_listed_columns_only(spark, sf001):
    got = writes.insert_columns(spark, sf001)
    feed = Store(sf001).feed(spark, "w_cart").where("rec_key IS NOT NULL")
    expected = brute_force_addresses(feed, "rec_key", 2, ["arrival_ts", "recv_seq"])
    expected = expected.withColumnRenamed("rec_key", "log_key").withColumn(
        "event_time", F.lit(None).cast("timestamp_ntz")
    )
    assert got.columns == ["log_partition", "log_offset", "log_key", "event_time", "kind", "amount"]
    assert_same(got, expected)


def test_insert_columns_refuses_unknown_column(spark, sf001):
    with pytest.raises(AppendError):
        writes.insert_columns(spark, sf001, writer_id="w_typo")


def test_append_continues_after_stored_offsets(spark, sf001):
    got = writes.append_offsets_continue(spark, sf001)
    store = Store(sf001)
    last = (
        store.records(spark).where("table_name = 'cart_updates'")
        .groupBy("log_partition").agg(F.max("log_offset").alias("last"))
    )
    feed = store.feed(spark, "w_cart").where("rec_key IS NOT NULL")
    expected = (
        brute_force_addresses(feed, "rec_key", 2, ["arrival_ts", "recv_seq"])
        .join(last, "log_partition", "left")
        .withColumn("log_offset", F.coalesce("last", F.lit(-1)) + 1 + F.col("log_offset"))
        .withColumnRenamed("rec_key", "log_key")
        .withColumn("event_time", F.lit(None).cast("timestamp_ntz"))
    )
    assert_same(got, expected)


def test_rekey_copy_regroups_under_new_key(spark, sf001):
    got = writes.rekey_copy(spark, sf001)
    src = Store(sf001).records(spark).where("table_name = 'access_audit' AND kind IS NOT NULL")
    expected = brute_force_addresses(
        src.select(
            F.col("kind").alias("log_key"),
            F.col("log_partition").alias("src_partition"),
            F.col("log_offset").alias("src_offset"),
            F.col("log_key").alias("account"),
            "event_time",
        ),
        "log_key", 4, ["src_partition", "src_offset"],
    )
    assert_same(got, expected)


def test_nested_payload_survives_roundtrip(spark, odd):
    got = writes.nested_payload_roundtrip(spark, odd)
    src = Store(odd).records(spark).where("table_name = 'sensor_alerts'")
    cols = ["log_key", "event_time", "kind", "amount", "tags", "origin"]
    assert spark_rows(got, cols) == spark_rows(src, cols)


def test_quarantine_keeps_every_row_on_one_side(spark, sf001):
    got = writes.quarantine_null_keys(spark, sf001)
    feed = Store(sf001).feed(spark, "w_meter_main")
    assert got.count() == feed.count()
    assert got.where("accepted").count() == feed.where("rec_key IS NOT NULL").count()
    assert got.where("NOT accepted AND rec_key IS NOT NULL").count() == 0


def test_replayed_batches_write_nothing(spark, sf001):
    row = writes.idempotent_batch_replay(spark, sf001).collect()[0]
    assert row.n_accepted == row.n_written
    assert row.n_accepted == Store(sf001).feed(spark, "w_cart").where("rec_key IS NOT NULL").count()
