"""Checks run before any read or write: consumer options and writer configurations.

An invalid consumer reads nothing and an invalid writer writes nothing; these functions say
which ones are invalid and why, for the whole fleet at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.operators.batching import DEFAULT_FLUSH_COUNT, DEFAULT_FLUSH_INTERVAL_MS
from tidelog.operators.joins import join_small


def check_consumers(consumers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per consumer: partitions of its table, and the first problem found, if any.

    'unknown_table' when the table is not catalogued (exact name), else 'bad_read_count'
    when the fetch size is null or below 1. A fetch size has no default.
    """
    tables = catalog.select(
        F.col("table_name"), F.col("partition_count").cast("int").alias("n_partitions")
    )
    joined = join_small(consumers, tables, on=["table_name"], how="left")
    problem = (
        F.when(F.col("n_partitions").isNull(), F.lit("unknown_table"))
        .when(F.col("read_count").isNull() | (F.col("read_count") < 1), F.lit("bad_read_count"))
    )
    return joined.select(
        "consumer_id",
        "n_partitions",
        problem.isNull().alias("valid"),
        problem.alias("problem"),
    )


def check_writers(sink_jobs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per writer: effective count and interval after defaults, and the first problem found.

    Checks, in order: 'unknown_table' (target not catalogued, exact name), 'bad_columns'
    (insert column list empty, repeating a name, or naming a column the table lacks,
    case-sensitive), 'bad_count' (below 1), 'bad_interval' (below 1 ms).
    """
    tables = catalog.select(F.col("table_name").alias("target_table"), F.col("columns").alias("_cols"))
    joined = join_small(sink_jobs, tables, on=["target_table"], how="left")
    cols = F.col("insert_columns")
    eff_count = F.coalesce(F.col("flush_count"), F.lit(DEFAULT_FLUSH_COUNT)).cast("int")
    eff_interval = F.coalesce(
        F.col("flush_interval_ms"), F.lit(DEFAULT_FLUSH_INTERVAL_MS)
    ).cast("long")
    bad_columns = (
        cols.isNull()
        | (F.size(cols) == 0)
        | (F.size(F.array_distinct(cols)) != F.size(cols))
        | (F.size(F.array_except(cols, F.col("_cols"))) > 0)
        | F.exists(cols, lambda c: c.isNull())
    )
    problem = (
        F.when(F.col("_cols").isNull(), F.lit("unknown_table"))
        .when(bad_columns, F.lit("bad_columns"))
        .when(eff_count < 1, F.lit("bad_count"))
        .when(eff_interval < 1, F.lit("bad_interval"))
    )
    return joined.select(
        "writer_id",
        eff_count.alias("eff_count"),
        eff_interval.alias("eff_interval_ms"),
        problem.isNull().alias("valid"),
        problem.alias("problem"),
    )
