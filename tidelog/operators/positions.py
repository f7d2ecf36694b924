"""Consumer positions: saved checkpoint lists, caller start offsets, and where a read begins.

A position is the last offset already consumed in a partition, so a read delivers offsets
strictly greater than it; -1 means nothing consumed yet. A consumer's saved checkpoint
list holds entries ``"<partition>_<offset>"`` in save order (``entry_seq``); the last saved
entry of a partition is its restored position. A read starts, per partition, from the
restored position, else the caller's start offset, else -1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.functions import NOTHING_READ, OFFSET, PARTITION, split_state_entry
from tidelog.operators.joins import join_small

CONSUMER = "consumer_id"


def restore_positions(state: DataFrame) -> DataFrame:
    """Rebuild positions from checkpoint lists (consumer_id, entry_seq, state_entry).

    One row per consumer and partition present in its list: (consumer_id, log_partition,
    restored_offset), taken from the entry with the largest entry_seq. Entries that are not
    ``"<int>_<int>"`` are skipped. Identical repeated entries change nothing.
    """
    part, offset = split_state_entry("state_entry")
    parsed = state.select(
        CONSUMER, "entry_seq", part.alias(PARTITION), offset.alias("restored_offset")
    ).where(F.col(PARTITION).isNotNull() & F.col("restored_offset").isNotNull())
    return parsed.groupBy(CONSUMER, PARTITION).agg(
        F.max_by("restored_offset", "entry_seq").alias("restored_offset")
    )


def consumer_partitions(consumers: DataFrame, catalog: DataFrame) -> DataFrame:
    """(consumer_id, table_name, log_partition) for every partition of each consumer's table.

    Consumers naming a table absent from the catalog give no rows.
    """
    tables = catalog.select("table_name", "partition_count")
    return (
        join_small(consumers.select(CONSUMER, "table_name"), tables, on=["table_name"])
        .select(
            CONSUMER,
            "table_name",
            F.explode(F.sequence(F.lit(0), F.col("partition_count") - 1)).alias(PARTITION),
        )
    )


def resolve_starts(
    partitions: DataFrame, caller_starts: DataFrame, restored: DataFrame | None = None
) -> DataFrame:
    """Decide each consumer's start per partition: restored, else caller's, else -1.

    ``partitions`` has (consumer_id, log_partition, ...) for the partitions to read;
    ``caller_starts`` has (consumer_id, log_partition, start_offset), null meaning absent;
    ``restored`` has (consumer_id, log_partition, restored_offset). Entries naming other
    partitions are ignored. Adds start_offset and chosen_from.
    """
    # Copies of one entry (same consumer and partition) count once.
    caller = (
        caller_starts.where(F.col("start_offset").isNotNull())
        .select(CONSUMER, PARTITION, F.col("start_offset").cast("long").alias("_caller"))
        .dropDuplicates([CONSUMER, PARTITION])
    )
    out = partitions.join(caller, on=[CONSUMER, PARTITION], how="left")
    if restored is not None:
        out = out.join(
            restored.select(CONSUMER, PARTITION, F.col("restored_offset").alias("_restored")),
            on=[CONSUMER, PARTITION],
            how="left",
        )
    else:
        out = out.withColumn("_restored", F.lit(None).cast("long"))
    return out.withColumn(
        "start_offset",
        F.coalesce("_restored", "_caller", F.lit(NOTHING_READ).cast("long")),
    ).withColumn(
        "chosen_from",
        F.when(F.col("_restored").isNotNull(), F.lit("checkpoint"))
        .when(F.col("_caller").isNotNull(), F.lit("caller"))
        .otherwise(F.lit("default")),
    ).drop("_caller", "_restored")


def after_start(records: DataFrame, starts: DataFrame, known_rows: int | None = None) -> DataFrame:
    """Records strictly after their partition's start.

    ``starts`` has (log_partition, start_offset) and possibly more key columns shared with
    ``records`` (such as table_name). It is small (one row per partition), so it is joined
    without shuffling the records; partitions absent from ``starts`` deliver nothing.
    """
    keys = [c for c in starts.columns if c in records.columns and c != "start_offset"]
    joined = join_small(records, starts, on=keys, known_rows=known_rows)
    return joined.where(F.col(OFFSET) > F.col("start_offset"))


def offsets_predicate(starts: dict[int, int], num_partitions: int):
    """A filter Parquet can use: OR over partitions of (log_partition = p AND log_offset > s).

    Every partition 0..num_partitions-1 is included; a missing or None start is -1 and
    entries for other partitions are ignored. The extra lower bound on log_offset lets the
    scan skip row groups before the per-partition test.
    """
    resolved = {p: NOTHING_READ for p in range(num_partitions)}
    for p, s in (starts or {}).items():
        if p is not None and 0 <= int(p) < num_partitions and s is not None:
            resolved[int(p)] = int(s)
    lowest = min(resolved.values())
    cond = None
    for p, s in sorted(resolved.items()):
        term = (F.col(PARTITION) == F.lit(p)) & (F.col(OFFSET) > F.lit(s))
        cond = term if cond is None else (cond | term)
    return (F.col(OFFSET) > F.lit(lowest)) & cond, resolved


def positions_after(delivered: DataFrame, starts: dict[int, int] | None, num_partitions: int) -> DataFrame:
    """Positions after a read: per partition 0..n-1, the largest delivered offset, or the
    start (-1 when none) where nothing was delivered. A valid start for the next read."""
    spark = delivered.sparkSession
    resolved = {p: NOTHING_READ for p in range(num_partitions)}
    for p, s in (starts or {}).items():
        if s is not None and 0 <= int(p) < num_partitions:
            resolved[int(p)] = int(s)
    base = spark.createDataFrame(sorted(resolved.items()), f"{PARTITION} int, _start long")
    hi = delivered.groupBy(PARTITION).agg(F.max(OFFSET).alias("_hi"))
    return base.join(hi, on=PARTITION, how="left").select(
        PARTITION, F.greatest(F.coalesce("_hi", "_start"), F.col("_start")).alias("last_offset")
    )
