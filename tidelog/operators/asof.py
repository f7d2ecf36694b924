"""Joining each event to the latest fact before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelog.operators.numbering import tag_ranges


def latest_before(
    events: DataFrame, facts: DataFrame, by: str, at: str, ties: list[str], num_ranges: int | None = None
) -> DataFrame:
    """Every event with ``match``: the latest fact with the same ``by`` and a time ``at`` not after its own.

    ``match`` is a struct of the fact's columns, null if there is none or if the event's ``by`` or ``at``
    is null. Of facts at the same time, the one largest in ``ties`` counts. Events keep their columns.

    Both sides are sorted together by (``by``, ``at``) into ranges of even size, so a frequent value
    spreads over many tasks. Each range looks back within itself; what it has not seen comes from a small
    table with the last fact of every range.
    """
    known = F.col(by).isNotNull() & F.col(at).isNotNull()
    keys = [F.col(by).alias("_by"), F.col(at).alias("_at")]
    fact, event = F.struct(*facts.columns), F.struct(*events.columns)
    order = [f"_tie{i}" for i in range(len(ties))]
    rows = facts.where(known).select(
        *keys, F.lit(0).alias("_side"), *[F.col(c).alias(o) for c, o in zip(ties, order)], fact.alias("_fact")
    ).unionByName(
        events.where(known).select(*keys, F.lit(1).alias("_side"), event.alias("_event")), allowMissingColumns=True
    )
    tags = tag_ranges(rows, ["_by"], ["_at", "_side", *order], num_ranges=num_ranges)
    so_far = Window.partitionBy("_by", tags.task).orderBy(tags.seq)
    seen = tags.ranged.withColumn("_seen", F.last("_fact", ignorenulls=True).over(so_far)).where("_side = 1")
    place_of_fact = F.when(F.col("_side") == 0, F.col(tags.seq))
    ends = tags.ranged.groupBy("_by", tags.task).agg(F.max_by("_fact", place_of_fact).alias("_last"))
    earlier = Window.partitionBy("_by").orderBy(tags.task).rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select("_by", tags.task, F.last("_last", ignorenulls=True).over(earlier).alias("_earlier"))
    matched = seen.join(ends, ["_by", tags.task]).select("_event.*", F.coalesce("_seen", "_earlier").alias("match"))
    return matched.unionByName(events.where(~known), allowMissingColumns=True)
