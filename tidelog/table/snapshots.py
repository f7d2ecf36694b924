"""Daily snapshots of a store, kept without copying records.

::

    <folder>/records/run=<id>/table_name=<t>/write_day=<d>/    records, stored once
    <folder>/snapshots/<day>.json                              which of them the store held that day

Records join the store on the day they were written and leave it after their table's retention, always
at midnight. So a snapshot is one range of days per table: removing records moves the start of the range,
and comparing two snapshots reads only the days that one of them lacks.
"""

from __future__ import annotations

import uuid
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.fs import HadoopFS
from tidelog.functions import TABLE_NAME, WRITE_TS
from tidelog.operators.joins import join_small
from tidelog.sources.store import LOG_SCHEMA

DAY = "write_day"


def snapshot_days(spark: SparkSession, folder: str) -> list[str]:
    """The days that have a snapshot, oldest first."""
    return sorted(n[:-5] for n in HadoopFS(spark).list_names(f"{folder}/snapshots") if n.endswith(".json"))


def _snapshot(spark: SparkSession, folder: str, day: str) -> dict:
    return HadoopFS(spark).read_json(f"{folder}/snapshots/{day}.json")


def record_days(spark: SparkSession, folder: str, records: DataFrame, catalog: DataFrame) -> list[str]:
    """Add the days after the last snapshot, up to the last one in ``records``; returns them.

    Every day gets a snapshot, also one without new records. ``records`` must hold these days completely;
    those of tables outside the catalog are left out. ``retention_days`` counts as it is in ``catalog``
    now, but never brings removed records back. A run that fails may be repeated: records that it wrote
    without a snapshot are never read.
    """
    known = snapshot_days(spark, folder)
    last = _snapshot(spark, folder, known[-1]) if known else {"runs": [], "tables": {}}
    new = join_small(records, catalog.select(TABLE_NAME), [TABLE_NAME]).withColumn(DAY, F.to_date(WRITE_TS))
    if known:
        new = new.where(F.col(WRITE_TS) >= F.lit(known[-1]).cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY"))
    first_new, last_new = new.agg(F.min(DAY), F.max(DAY)).first()
    if first_new is None:
        return []
    run = uuid.uuid4().hex
    # Rebalancing splits the days of busy tables and joins small ones, so files get an even size.
    new.hint("rebalance", TABLE_NAME, DAY).write.partitionBy(TABLE_NAME, DAY).parquet(f"{folder}/records/run={run}")
    retention = {r[TABLE_NAME]: r.retention_days for r in catalog.select(TABLE_NAME, "retention_days").collect()}
    tables, runs = last["tables"], [*last["runs"], run]
    day = date.fromisoformat(known[-1]) + timedelta(days=1) if known else first_new
    added = []
    while day <= last_new:
        for table, days in retention.items():
            start = tables.get(table, [str(first_new)])[0]
            if days is not None:
                start = max(start, str(day + timedelta(days=1 - days)))
            tables[table] = [start, str(day)]
        HadoopFS(spark).write_json(f"{folder}/snapshots/{day}.json", {"runs": runs, "tables": tables})
        added.append(str(day))
        day += timedelta(days=1)
    return added


def _held(snapshot: dict) -> Column:
    held = F.lit(False)
    for table, (start, end) in snapshot["tables"].items():
        held |= (F.col(TABLE_NAME) == table) & F.col(DAY).between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    return held


def _records(spark: SparkSession, folder: str, runs: list[str]) -> DataFrame:
    paths = [f"{folder}/records/run={run}" for run in runs]
    reader = spark.read.schema(f"{LOG_SCHEMA}, run string, {DAY} date").option("basePath", f"{folder}/records")
    return reader.parquet(*paths).drop("run")


def read_snapshot(spark: SparkSession, folder: str, day: str) -> DataFrame:
    """The records that the store held at the end of a day."""
    snapshot = _snapshot(spark, folder, day)
    return _records(spark, folder, snapshot["runs"]).where(_held(snapshot)).drop(DAY)


def changes_between(spark: SparkSession, folder: str, before: str, after: str) -> DataFrame:
    """Records in exactly one of two snapshots; ``change`` is ``removed`` or ``added``."""
    a, b = _snapshot(spark, folder, before), _snapshot(spark, folder, after)
    records = _records(spark, folder, max(a["runs"], b["runs"], key=len))
    changed = records.where(_held(a) != _held(b))
    return changed.withColumn("change", F.when(_held(a), "removed").otherwise("added")).drop(DAY)
