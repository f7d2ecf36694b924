"""Connected components of links between numbered items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm.storage import stored
from tidelog.operators.joins import join_small


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every item to the smallest item among them and itself.

    With ``larger_only`` only neighbours larger than the item are moved, else only smaller ones
    and the item; taking turns, the two shorten all paths and keep components whole. An item
    with very many neighbours is summed up before its smallest neighbour is joined back.
    """
    low, high = F.col("low"), F.col("high")
    if larger_only:
        around = links.select(low.alias("item"), high.alias("other")).unionByName(
            links.select(high.alias("item"), low.alias("other"))
        )
    else:
        around = links.select(high.alias("item"), low.alias("other"))
    least = around.groupBy("item").agg(F.min("other").alias("least"))
    least = least.select("item", F.least("item", "least").alias("least"))
    moved = join_small(around, least, ["item"])
    if larger_only:
        pairs = moved.where("other > item").select(F.col("least").alias("low"), F.col("other").alias("high"))
    else:
        pairs = moved.select(F.col("least").alias("low"), F.col("other").alias("high")).unionByName(
            least.select(F.col("least").alias("low"), F.col("item").alias("high"))
        )
    return pairs.where("low < high").distinct()


def components(links: DataFrame) -> DataFrame:
    """``item`` and ``component`` (its smallest item) for every item with a link.

    ``links`` has columns ``low`` and ``high``; order, repeats and loops do not matter.
    """
    current = stored(
        links.select(F.least("low", "high").alias("low"), F.greatest("low", "high").alias("high"))
        .where("low < high").distinct(),
        "links",
    )
    seen = None
    while True:
        mark = current.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            break
        seen = mark
        current = stored(_to_smallest(_to_smallest(current, True), False), "links")
    roots = current.select(F.col("low").alias("item")).distinct()
    return current.select(F.col("high").alias("item"), F.col("low").alias("component")).unionByName(
        roots.select("item", F.col("item").alias("component"))
    )
