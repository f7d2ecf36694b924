"""Daily snapshots of a store and their differences."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rowcompare import assert_same_rows, spark_rows
from tidelog.plans import upkeep
from tidelog.sources.store import Store
from tidelog.table.snapshots import changes_between, read_snapshot, record_days, snapshot_days

ADDRESS = ["table_name", "log_partition", "log_offset"]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_changes_match_reference_sql(spark, data_root, which):
    folder = f"{data_root}/{which}"
    changes = upkeep.snapshot_changes(spark, folder)
    assert changes.columns[:5] == [*ADDRESS, "change", "log_key"]
    assert_same_rows(changes, folder, upkeep.SNAPSHOT_CHANGES_SQL)


def test_snapshots_stay_readable_while_days_are_added(spark, sf0001, tmp_path):
    store, folder = Store(sf0001), str(tmp_path / "snapshots")
    records, catalog = store.records(spark), store.catalog(spark)
    early = record_days(spark, folder, records.where("write_ts < '2026-03-14'"), catalog)
    assert early[-1] == "2026-03-13"
    before = spark_rows(read_snapshot(spark, folder, "2026-03-12"), ADDRESS)
    late = record_days(spark, folder, records, catalog)
    assert late[0] == "2026-03-14" and snapshot_days(spark, folder) == early + late
    assert record_days(spark, folder, records, catalog) == []
    assert spark_rows(read_snapshot(spark, folder, "2026-03-12"), ADDRESS) == before
    after = spark_rows(read_snapshot(spark, folder, "2026-03-20"), ADDRESS)
    changes = changes_between(spark, folder, "2026-03-12", "2026-03-20")
    removed = spark_rows(changes.where(F.col("change") == "removed"), ADDRESS)
    added = spark_rows(changes.where(F.col("change") == "added"), ADDRESS)
    assert removed and added and before - removed + added == after
    in_one_run = str(tmp_path / "in-one-run")
    assert record_days(spark, in_one_run, records, catalog) == early + late
    assert spark_rows(read_snapshot(spark, in_one_run, "2026-03-20"), ADDRESS) == after
