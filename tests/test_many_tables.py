"""Jobs over all tables of a store: mirrors that continue, and one stream for all writers."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rowcompare import spark_rows
from tidelog.functions import key_partition
from tidelog.plans import ingest
from tidelog.sources.jobs import NamedJob
from tidelog.sources.store import Store
from tidelog.streaming import fanout
from tidelog.streaming.mirror import mirror_store, mirrored
from tidelog.table.writer import valid_writers

ADDRESS = ["table_name", "log_partition", "log_offset", "log_key", "write_ts", "amount"]


def test_a_mirror_copies_only_what_is_new(spark, sf0001, tmp_path):
    given = Store(sf0001)
    source, target = Store(str(tmp_path / "source")), Store(str(tmp_path / "mirror"))
    records = given.records(spark)
    given.catalog(spark).where("table_name <> 'sensor_alerts'").write.parquet(source.catalog_path)
    records.where("log_offset % 3 > 0 AND table_name <> 'sensor_alerts'").write.parquet(source.log_path)
    first = mirror_store(spark, source, target, "nightly", files_per_batch=1)
    assert first["records"] == source.records(spark).count()
    # Earlier offsets may land later, and tables may be added.
    given.catalog(spark).where("table_name = 'sensor_alerts'").write.mode("append").parquet(source.catalog_path)
    rest = records.where("log_offset % 3 = 0 OR table_name = 'sensor_alerts'")
    rest.write.mode("append").parquet(source.log_path)
    second = mirror_store(spark, source, target, "nightly")
    assert second["run"] == 2 and second["records"] == rest.count()
    assert mirror_store(spark, source, target, "nightly") == {"run": 3, "records": 0, "partitions": {}}
    assert spark_rows(mirrored(spark, target), ADDRESS) == spark_rows(records, ADDRESS)
    assert target.catalog(spark).count() == given.catalog(spark).count()
    assert NamedJob(spark, target.folder, "nightly").report(2) == second
    # The mirror is a store like any other.
    alerts = target.table(spark, "sensor_alerts").read(spark)
    assert alerts.count() == given.table(spark, "sensor_alerts").read(spark).count()


def test_a_failed_run_keeps_its_number(spark, tmp_path):
    job = NamedJob(spark, str(tmp_path), "copy")
    assert job.run() == job.run() == 1
    job.end(1, {"records": 5})
    assert NamedJob(spark, str(tmp_path), "copy").run() == 2
    with pytest.raises(ValueError):
        NamedJob(spark, str(tmp_path), "../copy")


def check_written(spark, folder, got):
    """Every accepted row of every valid writer once, dense offsets, arrival order for each writer."""
    store = Store(folder)
    writers = {w.writer_id: w for w in valid_writers(spark, store)}
    expected = None
    for w in writers.values():
        listed = [F.col(c) if c in w.insert_columns else F.lit(None).alias(c) for c in ("source", "kind", "amount", "attrs")]
        n = store.spec(spark, w.target_table).partition_count
        rows = store.feed(spark, w.writer_id).where("rec_key IS NOT NULL").select(
            F.lit(w.target_table).alias("table_name"), key_partition("rec_key", n).alias("log_partition"),
            F.col("rec_key").alias("log_key"), *listed,
        )
        expected = rows if expected is None else expected.unionByName(rows)
    columns = ["table_name", "log_partition", "log_key", "source", "kind", "amount", "attrs"]
    assert spark_rows(got, columns) == spark_rows(expected, columns)
    place = F.row_number().over(Window.partitionBy("table_name", "log_partition").orderBy("log_offset")) - 1
    assert got.select((place == F.col("log_offset")).alias("dense")).where("NOT dense").count() == 0


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_all_writers_fill_their_tables(spark, data_root, which):
    folder = f"{data_root}/{which}"
    check_written(spark, folder, ingest.run_all_writers(spark, folder))


def test_a_stop_between_two_tables_loses_and_repeats_nothing(spark, sf0001, tmp_path, monkeypatch):
    folder, state = sf0001, str(tmp_path / "job")
    append, calls = fanout.append, []

    def failing(*args, **kwargs):
        calls.append(1)
        if len(calls) == 3:
            raise RuntimeError("stopped for the test")
        return append(*args, **kwargs)

    monkeypatch.setattr(fanout, "append", failing)
    with pytest.raises(Exception, match="stopped for the test"):
        ingest.run_all_writers(spark, folder, state)
    monkeypatch.setattr(fanout, "append", append)
    check_written(spark, folder, ingest.run_all_writers(spark, folder, state))
    counts = {r.writer_id: r for r in fanout.read_counts(spark, state).collect()}
    feed = Store(folder).feed(spark).groupBy("writer_id").agg(F.count("*").alias("n"), F.count("rec_key").alias("keyed"))
    valid = {w.writer_id for w in valid_writers(spark, Store(folder))}
    for row in feed.collect():
        own = counts[row.writer_id]
        assert own.received == row.n
        assert (own.written, own.rejected) == ((row.keyed, row.n - row.keyed) if row.writer_id in valid else (0, 0))
