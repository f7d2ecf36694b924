"""Joining texts by the Jaccard similarity of their word runs, with Bayesian pruning.

Texts that agree in a band of MinHash values are candidates. Further MinHash values of a pair
are compared some at a time; after each step the pair is dropped if, given the matches so far,
the probability that its similarity reaches the threshold is below a tolerance. What is left
after the last step is verified exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm.components import components
from tidelog.llm.shingles import (
    THRESHOLD, cells, distinct_sets, exact_links, forest, min_hashes, pairs_of, shared_bands, shingle_sets,
)
from tidelog.llm.storage import stored
from tidelog.llm.words import pieces
from tidelog.operators.joins import join_small

# 16 bands of 4 values miss one pair in 4,500 at a similarity of 0.8, and fewer above.
BANDS, BAND_ROWS = 16, 4
STEP, STEPS = 32, 4
TOLERANCE = 1e-4


def fewest_matches(threshold: float, tolerance: float) -> list[int]:
    """For each step, the fewest matches with which a pair stays a candidate.

    Any similarity is as likely as another beforehand, so after m matches among n values its
    density is in proportion to s^m (1 - s)^(n - m).
    """
    s = (np.arange(20_000) + 0.5) / 20_000
    least = []
    for n in range(STEP, STEP * STEPS + 1, STEP):
        for m in range(n + 1):
            logs = m * np.log(s) + (n - m) * np.log(1 - s)
            density = np.exp(logs - logs.max())
            if density[s >= threshold].sum() >= tolerance * density.sum():
                least.append(m)
                break
    return least


def compared_values(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per item: MinHash values that no band used, and the whole set of runs."""
    for batch in pieces(batches, "text", 1_000_000):
        sets = shingle_sets(batch.column("text").to_pylist())
        values = min_hashes(sets, BANDS * BAND_ROWS, STEP * STEPS)
        yield pa.RecordBatch.from_arrays(
            [batch.column("item"), pa.array([v.tobytes() for v in values], pa.binary()),
             pa.array([s.tobytes() for s in sets], pa.binary())],
            names=["item", "hashes", "runs"],
        )


def likely_links(threshold: float, tolerance: float) -> Callable:
    """Links that connect the items of a bin whose pairs survive every step."""
    least = fewest_matches(threshold, tolerance)

    def prune(table: pa.Table) -> pa.Table:
        values = np.frombuffer(b"".join(table["hashes"].to_pylist()), np.uint32).reshape(-1, STEP * STEPS)
        items, root = table["item"].to_numpy(), np.arange(table.num_rows)
        for left, right in pairs_of(table):
            matches = np.zeros(len(left), np.int64)
            for step, fewest in enumerate(least):
                part = slice(step * STEP, (step + 1) * STEP)
                matches += (values[left, part] == values[right, part]).sum(axis=1)
                stays = matches >= fewest
                left, right, matches = left[stays], right[stays], matches[stays]
            joined = forest(np.concatenate([left, np.arange(len(root))]), np.concatenate([right, root]), len(root))
            root = joined
        linked = root != np.arange(len(root))
        return pa.table({"low": items[root[linked]], "high": items[linked]})

    return prune


def join_similar(
    docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = THRESHOLD, tolerance: float = TOLERANCE
) -> DataFrame:
    """Every document with the class of near copies that it belongs to.

    ``class_id`` is the smallest id in the class; classes are the components of the links.
    ``n_links`` counts the other texts at or above the threshold, ``copies`` the documents with
    the same set of runs (one for itself) and ``copy_of`` is the smallest id among those. Words
    are compared without regard to the case of A to Z. Null texts and texts without a word are
    in classes of their own. Repeated rows give repeated result rows; other columns are ignored.
    """
    items = docs.select(F.col(key).alias("item"), F.col(text).alias("text"))
    placed = stored(distinct_sets(items, BANDS, BAND_ROWS), "distinct-texts")
    firsts = placed.where("item = first").select("item", "bands").dropDuplicates(["item"])
    members = stored(shared_bands(firsts), "shared-bands")
    compared = stored(
        join_small(items, members.select("item").distinct(), ["item"])
        .mapInArrow(compared_values, "item long, hashes binary, runs binary").dropDuplicates(["item"]),
        "compared-values",
    )
    likely = (
        cells(members, block=1024).join(compared.select("item", "hashes"), "item")
        .groupBy("bin").applyInArrow(likely_links(threshold, tolerance), "low long, high long")
    )
    groups = stored(components(likely), "likely-groups")
    sized = join_small(groups, groups.groupBy("component").agg(F.count("*").alias("n")), ["component"])
    verified = stored(
        cells(sized.withColumnRenamed("component", "bucket"), block=256)
        .join(compared.select("item", "runs"), "item")
        .groupBy("bin").applyInArrow(exact_links(threshold), "item long, other long, links long"),
        "verified-links",
    )
    linked = (
        verified.groupBy("item").agg(F.sum("links").alias("n_links"))
        .join(components(verified.select(F.col("item").alias("low"), F.col("other").alias("high"))), "item")
        .withColumnRenamed("item", "first")
    )
    found = join_small(placed.select("item", "first", "copies"), linked, ["first"], "left")
    classed = found.select(
        F.col("item").alias(key), F.coalesce("component", "first").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), "copies", F.col("first").alias("copy_of"),
    )
    empty = docs.where(~F.coalesce(F.col(text), F.lit("")).rlike(r"[^\x20\x09-\x0D]"))
    alone = empty.select(
        key, F.col(key).alias("class_id"), F.lit(0).cast("long").alias("n_links"),
        F.lit(1).cast("long").alias("copies"), F.col(key).alias("copy_of"),
    )
    return classed.unionByName(alone)
