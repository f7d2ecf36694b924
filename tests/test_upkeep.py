"""Clean-ups, retention reports and positions by time."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rowcompare import assert_same_rows, spark_rows
from tidelog.operators.time_index import positions_at, time_index
from tidelog.plans import upkeep
from tidelog.table.append import append


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [(upkeep.positions_at_time, upkeep.POSITIONS_AT_TIME_SQL), (upkeep.store_maintenance, upkeep.STORE_MAINTENANCE_SQL)],
)
def test_job_matches_reference_sql(spark, data_root, which, job, sql):
    folder = f"{data_root}/{which}"
    assert_same_rows(job(spark, folder), folder, sql)


def test_narrow_stretches_give_the_same_positions(spark, tmp_path):
    rows = [("t", p, o, f"2026-03-{2 + (o * 7 + p) % 20:02d} 00:00:00") for p in range(3) for o in range(0, 60, p + 1)]
    records = spark.createDataFrame(rows, "table_name string, log_partition int, log_offset long, write_ts string")
    records = records.withColumn("write_ts", F.col("write_ts").cast("timestamp_ntz"))
    catalog = spark.createDataFrame([("t", 4)], "table_name string, partition_count int")
    for day in (1, 9, 21, 28):
        since = f"2026-03-{day:02d} 00:00:00"
        expected = {("t", 3, -1, 0): 1}
        for p in range(3):
            offsets = [o for _, q, o, _ in rows if q == p]
            new = [o for _, q, o, ts in rows if q == p and ts >= since]
            start = max([o for o in offsets if not new or o < min(new)], default=-1)
            expected["t", p, start, sum(o > start for o in offsets)] = 1
        for width in (1, 7, 1000):
            got = positions_at(time_index(records, width), records, catalog, F.lit(since).cast("timestamp_ntz"), width)
            assert spark_rows(got, got.columns) == expected


def keyed(spark, values):
    return spark.createDataFrame([(f"k{v}", v) for v in values], "log_key string, v int")
