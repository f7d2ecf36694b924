"""Writer settings and the steps every writer runs before rows reach a table.

A writer receives rows with a record key (``rec_key``) and payload, fills a chosen list of
the target table's columns, and flushes its buffer at ``count`` rows or every
``interval_ms`` milliseconds. Rows with a null key cannot be routed to a partition; they are
set aside in a quarantine folder instead of failing the write.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions import KEY
from tidelog.operators.batching import DEFAULT_FLUSH_COUNT, DEFAULT_FLUSH_INTERVAL_MS
from tidelog.operators.validation import check_writers
from tidelog.sources.catalog import LakeTable
from tidelog.sources.store import Store
from tidelog.table.layout import create_table

# Arrival order of rows at a writer: arrival time, then receive number.
ARRIVAL_ORDER = ["arrival_ts", "recv_seq"]


class WriterConfigError(ValueError):
    """A writer configuration failed its checks; the writer writes nothing."""


@dataclass(frozen=True)
class WriterConfig:
    writer_id: str
    target_table: str
    insert_columns: tuple[str, ...]
    count: int = DEFAULT_FLUSH_COUNT
    interval_ms: int = DEFAULT_FLUSH_INTERVAL_MS


def valid_writers(spark: SparkSession, store: Store) -> list[WriterConfig]:
    """Settings of all writers that pass their checks, with defaults filled in."""
    jobs = store.read(spark, "sink_jobs")
    checked = check_writers(jobs, store.catalog(spark)).where("valid")
    return [
        WriterConfig(r.writer_id, r.target_table, tuple(r.insert_columns), int(r.eff_count), int(r.eff_interval_ms))
        for r in checked.join(jobs, "writer_id").orderBy("writer_id").collect()
    ]


def load_writer(spark: SparkSession, store: Store, writer_id: str) -> WriterConfig:
    """Read and check one writer's settings; raises WriterConfigError if it is invalid."""
    jobs = store.read(spark, "sink_jobs").where(F.col("writer_id") == F.lit(writer_id))
    checked = check_writers(jobs, store.catalog(spark)).collect()
    if not checked:
        raise WriterConfigError(f"unknown writer {writer_id!r}")
    check = checked[0]
    if not check.valid:
        raise WriterConfigError(f"writer {writer_id} is invalid: {check.problem}")
    row = store.writer(spark, writer_id)
    return WriterConfig(
        writer_id=writer_id,
        target_table=row.target_table,
        insert_columns=tuple(row.insert_columns),
        count=int(check.eff_count),
        interval_ms=int(check.eff_interval_ms),
    )


def split_null_keys(rows: DataFrame, key_col: str = "rec_key") -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): rows with a null key are rejected; '' and blanks are keys."""
    return rows.where(F.col(key_col).isNotNull()), rows.where(F.col(key_col).isNull())


def as_records(rows: DataFrame, key_col: str = "rec_key") -> DataFrame:
    """Writer rows as table input: the key becomes ``log_key``."""
    return rows.withColumnRenamed(key_col, KEY)


def quarantine(rows: DataFrame, folder: str, key_col: str = "rec_key") -> DataFrame:
    """Write the rejected (null-key) rows to ``folder``; return the accepted rows."""
    accepted, rejected = split_null_keys(rows, key_col)
    rejected.write.mode("append").parquet(folder)
    return accepted


def fresh_table(spark: SparkSession, store: Store, table_name: str, root: str, partitions: int | None = None) -> LakeTable:
    """An empty table folder shaped like a catalogued table (optionally re-partitioned)."""
    spec = store.spec(spark, table_name)
    if partitions is not None:
        spec = replace(spec, partition_count=partitions)
    return create_table(spark, root, spec)
