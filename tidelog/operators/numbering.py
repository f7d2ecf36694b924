"""Numbering rows 1, 2, 3, ... within groups, in order, without sending a group to one task.

Offsets are dense per log partition, and partitions are very uneven: one partition may hold
a third of a table. ``row_number()`` over ``Window.partitionBy(partition)`` would sort that
whole partition in a single task. Instead the rows are range-partitioned on
(group, order), so a large group is spread over many consecutive tasks, each sorted
locally. A small table of per-task counts per group gives each task the number of rows
that precede it in the group; a row's number is that prefix plus its place in the task.

The task and position tags must be computed once and then read twice (for the counts and
for the rows): Spark seeds its range-partitioning sample per query plan, so planning the
partitioning twice could place rows differently. Results handed back lazily keep the tags
in a reliable ``checkpoint()`` in the session's shared checkpoint folder; a caller that
finishes at once (an append) only caches them, because a lost cached block is recomputed
through the same exchange with the same range bounds.
"""
from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType
from pyspark.storagelevel import StorageLevel

from tidelog.operators.joins import join_small
from tidelog.session import checkpoint_root

_TASK = "_nb_task"
_SEQ = "_nb_seq"
_FIRST = "_nb_first"
_BEFORE = "_nb_before"
_COUNT = "_nb_count"


def _as_cols(items) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


# Largest per-task count table whose prefix sums are taken on the driver. Ranges are
# contiguous in (group, order), so the table has at most groups + tasks - 1 rows.
DRIVER_PREFIX_ROWS = 200_000


def number_within(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str | Column],
    out_col: str = "row_no",
    num_ranges: int | None = None,
    max_groups: int | None = None,
) -> DataFrame:
    """Add ``out_col``: the 1-based position of each row within its group in the given order.

    Ties in the order are numbered in some order, still 1..n without gaps. ``max_groups``
    is a known upper bound on the number of groups (for example a table's partition count);
    when given and small, the per-task counts are summed on the driver and broadcast.
    """
    return number_with_totals(df, group_cols, order_cols, out_col, num_ranges, max_groups)[0]


@dataclass
class RangeTags:
    """Rows range-partitioned on (group, order), tagged with task and position, checkpointed.

    ``per_task`` holds (group values..., task, rows, first position) when the table was small
    enough to collect; ``totals`` then maps each group (a tuple) to its row count.
    """

    ranged: DataFrame
    group_cols: list[str]
    n_ranges: int
    max_groups: int | None
    per_task: list | None
    totals: dict | None
    cached: bool = False
    # The columns that hold a row's task and its place there.
    task: str = _TASK
    seq: str = _SEQ

    def release(self) -> None:
        """Drop the cached rows of a ``keep="cache"`` tagging once the caller is done."""
        if self.cached:
            self.ranged.unpersist()


def tag_ranges(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str | Column],
    num_ranges: int | None = None,
    max_groups: int | None = None,
    keep: str = "checkpoint",
) -> RangeTags:
    """First half of numbering: range-partition, sort, tag and keep the rows.

    ``keep="checkpoint"`` writes the tagged rows to the shared checkpoint folder, so the
    result can be used lazily for as long as needed. ``keep="cache"`` only caches them, for
    a caller that finishes with them right away and then calls ``release()``: a lost
    cached block is recomputed through the same range exchange (same bounds), and
    re-sorting can only reorder rows with equal sort keys, which keeps the numbering a
    one-to-one map onto 1..n.
    """
    if keep not in ("checkpoint", "cache"):
        raise ValueError("keep must be 'checkpoint' or 'cache'")
    spark = df.sparkSession
    n_ranges = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = _as_cols(order_cols)
    groups = _as_cols(group_cols)
    checkpoint_root(spark)
    tagged = (
        df.repartitionByRange(n_ranges, *groups, *order)
        .sortWithinPartitions(*groups, *order)
        .withColumn(_TASK, F.spark_partition_id())
        .withColumn(_SEQ, F.monotonically_increasing_id())
    )
    # Writing a checkpoint recomputes its input after the first pass; keeping the sorted,
    # tagged rows cached meanwhile spares a second sort.
    tagged.persist(StorageLevel.MEMORY_AND_DISK)
    if keep == "cache":
        ranged = tagged
    else:
        try:
            ranged = tagged.checkpoint(eager=True)
        finally:
            tagged.unpersist()
    per_task, totals = None, None
    if max_groups is not None and max_groups + n_ranges <= DRIVER_PREFIX_ROWS:
        counts = ranged.groupBy(*group_cols, _TASK).agg(
            F.count(F.lit(1)).alias(_COUNT), F.min(_SEQ).alias(_FIRST)
        )
        per_task = sorted(
            (tuple(r) for r in counts.collect()),
            key=lambda r: (tuple((v is None, v) for v in r[: len(group_cols)]), r[-3]),
        )
        totals = {}
        for r in per_task:
            key = r[: len(group_cols)]
            totals[key] = totals.get(key, 0) + r[-2]
    return RangeTags(
        ranged, list(group_cols), n_ranges, max_groups, per_task, totals, cached=keep == "cache"
    )


def apply_numbers(tags: RangeTags, out_col: str, start_by_group: dict | None = None) -> DataFrame:
    """Second half of numbering: add ``out_col`` = start of the group + position in the group.

    ``start_by_group`` maps a group (tuple of values) to a number added to every row of it,
    so a row's value is start + 1, start + 2, ...; groups absent from it start at 0.
    """
    spark = tags.ranged.sparkSession
    group_cols = tags.group_cols
    starts = start_by_group or {}
    if tags.per_task is not None:
        running: dict = {}
        out_rows = []
        for r in tags.per_task:
            key = r[: len(group_cols)]
            before = running.get(key, 0)
            out_rows.append((*key, r[-3], r[-1], before + int(starts.get(key, 0))))
            running[key] = before + r[-2]
        schema = StructType(
            [tags.ranged.schema[c] for c in group_cols]
            + [
                StructField(_TASK, IntegerType()),
                StructField(_FIRST, LongType()),
                StructField(_BEFORE, LongType()),
            ]
        )
        prefix = spark.createDataFrame(out_rows, schema)
        bound = len(out_rows)
    else:
        if starts:
            raise ValueError("group starts need the per-task counts on the driver (max_groups)")
        per_task = tags.ranged.groupBy(*group_cols, _TASK).agg(
            F.count(F.lit(1)).alias(_COUNT), F.min(_SEQ).alias(_FIRST)
        )
        before = Window.partitionBy(*group_cols).orderBy(_TASK).rowsBetween(
            Window.unboundedPreceding, -1
        )
        prefix = per_task.select(
            *group_cols,
            _TASK,
            _FIRST,
            F.coalesce(F.sum(_COUNT).over(before), F.lit(0)).alias(_BEFORE),
        )
        bound = None if tags.max_groups is None else tags.max_groups + tags.n_ranges
    joined = join_small(tags.ranged, prefix, [*group_cols, _TASK], known_rows=bound, null_safe=True)
    return joined.withColumn(
        out_col, (F.col(_BEFORE) + (F.col(_SEQ) - F.col(_FIRST)) + 1).cast("long")
    ).drop(_TASK, _SEQ, _FIRST, _BEFORE)


def number_with_totals(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str | Column],
    out_col: str = "row_no",
    num_ranges: int | None = None,
    max_groups: int | None = None,
) -> tuple[DataFrame, dict | None]:
    """``number_within`` that also returns each group's row count when it is known.

    The counts (a dict from the tuple of group values to rows) come for free when the
    per-task table is small enough to sum on the driver, which needs ``max_groups``;
    otherwise None is returned in their place.
    """
    tags = tag_ranges(df, group_cols, order_cols, num_ranges, max_groups)
    return apply_numbers(tags, out_col), tags.totals


def first_n_within(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str | Column],
    n: int,
    out_col: str = "rank",
) -> DataFrame:
    """The first ``n`` rows of each group in order, numbered 1..n.

    Spark plans ``row_number() <= n`` with a per-task group limit ahead of the shuffle, so
    each task sends at most ``n`` rows per group however large the group is.
    """
    w = Window.partitionBy(*group_cols).orderBy(*_as_cols(order_cols))
    return (
        df.withColumn(out_col, F.row_number().over(w))
        .where(F.col(out_col) <= F.lit(int(n)))
        .withColumn(out_col, F.col(out_col).cast("int"))
    )
