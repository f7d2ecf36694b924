"""An index from write times to offsets.

Write times need not rise with offsets, so finding where to read from again takes the smallest offset
written since a time. The index holds one row per stretch of offsets: how many records, which offsets,
and the newest write time. Only the first stretch with a new enough record must be looked at closely.
The index of new records can be added to that of earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.functions import OFFSET, PARTITION, TABLE_NAME, WRITE_TS
from tidelog.operators.joins import join_small
from tidelog.operators.summary import all_partitions

OFFSETS_PER_STRETCH = 100_000
# Up to this many partitions, their stretches are spelled out, so Parquet skips all other records.
SPELLED_OUT = 256
_PLACE = [TABLE_NAME, PARTITION]


def _stretch(width: int) -> Column:
    return F.floor(F.col(OFFSET) / F.lit(width)).alias("stretch")


def time_index(records: DataFrame, width: int = OFFSETS_PER_STRETCH) -> DataFrame:
    """One row per table, partition and stretch of ``width`` offsets that holds records."""
    return records.groupBy(*_PLACE, _stretch(width)).agg(
        F.count(F.lit(1)).alias("n_rows"), F.max(OFFSET).alias("last_offset"), F.max(WRITE_TS).alias("newest")
    )


def _inside(records: DataFrame, first: DataFrame, width: int) -> DataFrame:
    """The records of one stretch for each partition in ``first``."""
    known = first.limit(SPELLED_OUT + 1).collect()
    if len(known) > SPELLED_OUT:
        return join_small(records, first, _PLACE).where(_stretch(width) == F.col("first")).drop("first")
    wanted = F.lit(False)
    for table, partition, stretch in known:
        offsets = F.col(OFFSET).between(stretch * width, (stretch + 1) * width - 1)
        wanted |= (F.col(TABLE_NAME) == table) & (F.col(PARTITION) == partition) & offsets
    return records.where(wanted)


def positions_at(
    index: DataFrame, records: DataFrame, catalog: DataFrame, since: Column, width: int = OFFSETS_PER_STRETCH
) -> DataFrame:
    """Start positions that miss no record written at ``since`` or later, for every catalogued partition.

    ``start_offset`` is the last stored offset before all such records: the last one of the partition if
    there are none, -1 if nothing lies before them. ``n_records`` counts what a read from there delivers.
    ``index`` must cover ``records`` and have the same ``width``.
    """
    first = index.where(F.col("newest") >= since).groupBy(*_PLACE).agg(F.min("stretch").alias("first"))
    # The records of those stretches, at most one for each partition.
    near = _inside(records.select(*_PLACE, OFFSET, WRITE_TS), first, width)
    found = near.groupBy(*_PLACE).agg(F.min(F.when(F.col(WRITE_TS) >= since, F.col(OFFSET))).alias("found"))
    inside = join_small(near, found, _PLACE).groupBy(*_PLACE).agg(
        F.max(F.when(F.col(OFFSET) < F.col("found"), F.col(OFFSET))).alias("before"),
        F.count(F.when(F.col(OFFSET) >= F.col("found"), 1)).alias("n_inside"),
    )
    around = index.join(first, _PLACE, "left").groupBy(*_PLACE).agg(
        F.max(F.when(F.col("first").isNull() | (F.col("stretch") < F.col("first")), F.col("last_offset"))).alias("earlier"),
        F.sum(F.when(F.col("stretch") > F.col("first"), F.col("n_rows")).otherwise(0)).alias("n_later"),
    )
    joined = all_partitions(catalog).join(around, _PLACE, "left").join(inside, _PLACE, "left")
    return joined.select(
        *_PLACE,
        F.coalesce("before", "earlier", F.lit(-1)).cast("long").alias("start_offset"),
        (F.coalesce("n_inside", F.lit(0)) + F.coalesce("n_later", F.lit(0))).cast("long").alias("n_records"),
    )
