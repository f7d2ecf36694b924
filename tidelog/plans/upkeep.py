"""Jobs that keep a store in order and help operators to find their place in it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions import OFFSET, PARTITION, TABLE_NAME, WRITE_TS
from tidelog.operators.joins import join_small
from tidelog.operators.positions import CONSUMER, consumer_partitions, resolve_starts, restore_positions
from tidelog.operators.shares import equal_shares
from tidelog.operators.summary import all_partitions
from tidelog.operators.time_index import positions_at, time_index
from tidelog.session import new_work_dir
from tidelog.sources.store import Store
from tidelog.table.layout import create_table
from tidelog.table.maintenance import clean_table
from tidelog.table.snapshots import changes_between, record_days

POSITIONS_AT_TIME_SQL = """
WITH parts AS (
  SELECT table_name, CAST(unnest(range(partition_count)) AS INTEGER) AS log_partition FROM lake_tables
), first AS (
  SELECT table_name, log_partition, min(log_offset) AS found FROM lake_log
  WHERE write_ts >= TIMESTAMP '2026-03-16 00:00:00' GROUP BY ALL
), starts AS (
  SELECT p.table_name, p.log_partition, coalesce(max(l.log_offset), -1) AS start_offset
  FROM parts p LEFT JOIN first f USING (table_name, log_partition)
  LEFT JOIN lake_log l ON l.table_name = p.table_name AND l.log_partition = p.log_partition
    AND (f.found IS NULL OR l.log_offset < f.found)
  GROUP BY ALL
)
SELECT s.*, count(l.log_offset) AS n_records
FROM starts s LEFT JOIN lake_log l ON l.table_name = s.table_name AND l.log_partition = s.log_partition
  AND l.log_offset > s.start_offset
GROUP BY ALL
"""


def positions_at_time(spark: SparkSession, folder: str, since: str = "2026-03-16 00:00:00") -> DataFrame:
    """For every partition, where to start reading to receive everything written since a time (UTC)."""
    store = Store(folder)
    records = store.records(spark).select(TABLE_NAME, PARTITION, OFFSET, WRITE_TS)
    path = f"{new_work_dir(spark, 'time-index')}/index"
    time_index(records).write.parquet(path)
    return positions_at(
        spark.read.parquet(path), records, store.catalog(spark), F.lit(since).cast("timestamp_ntz")
    )


STORE_MAINTENANCE_SQL = """
WITH parts AS (
  SELECT table_name, retention_days, CAST(unnest(range(partition_count)) AS INTEGER) AS log_partition FROM lake_tables
), marked AS (
  SELECT p.table_name, p.log_partition, l.log_offset,
    coalesce(l.write_ts < TIMESTAMP '2026-04-03 00:00:00' - to_days(p.retention_days), false) AS expired
  FROM parts p LEFT JOIN lake_log l USING (table_name, log_partition)
), restored AS (
  SELECT consumer_id, CAST(split_part(state_entry, '_', 1) AS INTEGER) AS log_partition,
    arg_max(CAST(split_part(state_entry, '_', 2) AS BIGINT), entry_seq) AS r
  FROM source_checkpoints WHERE regexp_full_match(state_entry, '-?[0-9]+_-?[0-9]+') GROUP BY ALL
), starts AS (
  SELECT DISTINCT c.consumer_id, p.table_name, p.log_partition, coalesce(r.r, s.start_offset, -1) AS start_offset
  FROM consumers c JOIN parts p USING (table_name)
  LEFT JOIN restored r USING (consumer_id, log_partition)
  LEFT JOIN consumer_starts s USING (consumer_id, log_partition)
), losers AS (
  SELECT DISTINCT s.table_name, s.log_partition, s.consumer_id
  FROM starts s JOIN marked m USING (table_name, log_partition) WHERE m.expired AND m.log_offset > s.start_offset
), lost AS (
  SELECT table_name, log_partition, list(consumer_id ORDER BY consumer_id) AS lost_by FROM losers GROUP BY ALL
)
SELECT m.table_name, m.log_partition, count(m.log_offset) FILTER (m.expired) AS n_expired,
  count(m.log_offset) FILTER (NOT m.expired) AS n_kept,
  min(m.log_offset) FILTER (NOT m.expired) AS first_offset, max(m.log_offset) FILTER (NOT m.expired) AS last_offset,
  coalesce(any_value(lost.lost_by), []) AS lost_by
FROM marked m LEFT JOIN lost USING (table_name, log_partition) GROUP BY ALL
"""


def store_maintenance(
    spark: SparkSession, folder: str, now: str = "2026-04-03 00:00:00", target: str | None = None
) -> DataFrame:
    """Write the store without expired records, one cleaned table folder per table, and report on it.

    A record expires ``retention_days`` days after it was written; without that setting it never does.
    The report counts removed and kept records per partition and names the consumers that had not read
    some of the removed ones (``lost_by``). ``target`` receives the tables; they can be appended to.
    """
    store = Store(folder)
    target = target or new_work_dir(spark, "maintained-store")
    catalog = store.catalog(spark)
    kept = None
    for row in catalog.select(TABLE_NAME, "retention_days").collect():
        source = store.table(spark, row[TABLE_NAME])
        limit = F.lit(now).cast("timestamp_ntz") - F.expr(f"make_dt_interval({row.retention_days or 0})")
        keep = F.lit(True) if row.retention_days is None else F.col(WRITE_TS) >= limit
        table = create_table(spark, f"{target}/{row[TABLE_NAME]}", source.spec)
        stored = F.col(PARTITION).between(0, source.partition_count - 1)
        cleaned = clean_table(spark, table, keep, source.read(spark).where(stored))
        rows = cleaned.read(spark, columns=[]).select(TABLE_NAME, PARTITION, OFFSET)
        kept = rows if kept is None else kept.unionByName(rows)
    known = catalog.select(TABLE_NAME, F.col("retention_days").alias("_days"))
    limit = F.lit(now).cast("timestamp_ntz") - F.make_dt_interval(F.col("_days"))
    expired = join_small(store.records(spark).select(TABLE_NAME, PARTITION, OFFSET, WRITE_TS), known, [TABLE_NAME])
    removed = expired.where(F.col(WRITE_TS) < limit).groupBy(TABLE_NAME, PARTITION).agg(
        F.count(F.lit(1)).alias("n_expired"), F.max(OFFSET).alias("last_expired")
    )
    left = kept.groupBy(TABLE_NAME, PARTITION).agg(
        F.count(F.lit(1)).alias("n_kept"), F.min(OFFSET).alias("first_offset"), F.max(OFFSET).alias("last_offset")
    )
    starts = resolve_starts(
        consumer_partitions(store.read(spark, "consumers"), catalog),
        store.read(spark, "consumer_starts"),
        restore_positions(store.read(spark, "source_checkpoints")),
    )
    lost = (
        starts.join(removed, [TABLE_NAME, PARTITION]).where(F.col("last_expired") > F.col("start_offset"))
        .groupBy(TABLE_NAME, PARTITION).agg(F.array_sort(F.collect_set(CONSUMER)).alias("lost_by"))
    )
    report = all_partitions(catalog)
    for part in (removed, left, lost):
        report = report.join(part, [TABLE_NAME, PARTITION], "left")
    return report.select(
        TABLE_NAME, PARTITION,
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_expired", "n_kept")],
        "first_offset", "last_offset", F.coalesce("lost_by", F.array().cast("array<string>")).alias("lost_by"),
    )


BACKFILL_SHARES_SQL = """
WITH numbered AS (
  SELECT table_name, log_partition, log_offset,
    row_number() OVER (PARTITION BY table_name ORDER BY log_partition, log_offset) - 1 AS k,
    count(*) OVER (PARTITION BY table_name) AS c,
    lag(log_offset, 1, -1) OVER (PARTITION BY table_name, log_partition ORDER BY log_offset) AS before
  FROM lake_log WHERE table_name IN (SELECT table_name FROM lake_tables)
)
SELECT table_name, CAST(16 * k // c AS INTEGER) AS worker, log_partition,
  min(before) AS start_offset, max(log_offset) AS end_offset, count(*) AS n_records
FROM numbered GROUP BY ALL
"""


def backfill_shares(spark: SparkSession, folder: str, workers: int = 16) -> DataFrame:
    """Cut every catalogued table into equal shares for workers that reprocess it in parallel.

    Shares are ranges of offsets and differ by at most one record, however uneven partitions are.
    ``tidelog.operators.shares.read_share`` reads one of them alone.
    """
    store = Store(folder)
    records = store.records(spark).select(TABLE_NAME, PARTITION, OFFSET)
    known = join_small(records, store.catalog(spark).select(TABLE_NAME), [TABLE_NAME])
    return equal_shares(known, workers)


SNAPSHOT_CHANGES_SQL = """
WITH held AS (
  SELECT l.*, retention_days AS days,
    write_ts < TIMESTAMP '2026-03-13' AND NOT coalesce(write_ts < TIMESTAMP '2026-03-13' - to_days(days), false) AS in_a,
    write_ts < TIMESTAMP '2026-03-21' AND NOT coalesce(write_ts < TIMESTAMP '2026-03-21' - to_days(days), false) AS in_b
  FROM lake_log l JOIN lake_tables t USING (table_name)
)
SELECT table_name, log_partition, log_offset, CASE WHEN in_a THEN 'removed' ELSE 'added' END AS change,
  log_key, write_ts, event_time, source, kind, amount, attrs, tags, origin
FROM held WHERE in_a <> in_b
"""


def snapshot_changes(
    spark: SparkSession, folder: str, before: str = "2026-03-12", after: str = "2026-03-20", target: str | None = None
) -> DataFrame:
    """Keep a snapshot of the store for every day and show what changed between two of them.

    ``target`` keeps the snapshots; called again with it, only days after the last one are added.
    """
    store = Store(folder)
    target = target or new_work_dir(spark, "snapshots")
    record_days(spark, target, store.records(spark), store.catalog(spark))
    changes = changes_between(spark, target, before, after)
    address = [TABLE_NAME, PARTITION, OFFSET]
    return changes.select(*address, "change", *[c for c in changes.columns if c not in (*address, "change")])
