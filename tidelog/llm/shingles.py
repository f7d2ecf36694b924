"""Sets of word runs, their MinHash values, and exact similarity within groups."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm.storage import stored
from tidelog.llm.words import distinct, mixed, pieces, text_words, windows

WIDTH = 5
THRESHOLD = 0.8
_RANDOM = np.random.default_rng(5).integers(1, 2**63, (2, 512), dtype=np.uint64)


def shingle_sets(texts: list[str | None], width: int = WIDTH) -> list[np.ndarray]:
    """The sorted distinct runs of ``width`` words of each text, as hashes.

    A text with fewer words is one run of all of them; one without words has no runs.
    """
    words, counts = text_words(texts)
    runs, at, out = windows(words, width), 0, []
    for n in counts.tolist():
        if n >= width:
            out.append(distinct(runs[at : at + n - width + 1]))
        else:
            out.append(windows(words[at : at + n], n) if n else np.empty(0, np.uint64))
        at += n
    return out


def min_hashes(sets: list[np.ndarray], first: int, count: int) -> np.ndarray:
    """MinHash values ``first`` to ``first + count`` of sets that are not empty, a row per set."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *[len(s) for s in sets[:-1]]])
    out = np.empty((len(sets), count), np.uint32)
    for k in range(count):
        flip, factor = _RANDOM[0, first + k], _RANDOM[1, first + k] | np.uint64(1)
        out[:, k] = np.minimum.reduceat(((values ^ flip) * factor) >> np.uint64(32), starts)
    return out


def band_keys(hashes: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` values; sets that agree in a band share its key."""
    bands = hashes.reshape(len(hashes), -1, rows).astype(np.uint64)
    keys = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2])
    for k in range(rows):
        keys = mixed(keys * np.uint64(31) + bands[:, :, k] + np.uint64(1))
    return keys.view(np.int64)


def banded(bands: int, rows: int) -> Callable:
    """Per item with a word: a 128-bit digest of its set, and its band keys."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 1_000_000):
            sets = shingle_sets(batch.column("text").to_pylist())
            full = np.flatnonzero([len(s) > 0 for s in sets])
            if not len(full):
                continue
            sets = [sets[i] for i in full]
            keys = band_keys(min_hashes(sets, 0, bands * rows), rows)
            digests = [np.array([mixed(s + np.uint64(k)).sum() for s in sets], np.uint64).view(np.int64) for k in (1, 2)]
            offsets = np.arange(0, keys.size + 1, bands, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("item").take(pa.array(full)), *map(pa.array, digests),
                 pa.ListArray.from_arrays(offsets, pa.array(keys.reshape(-1)))],
                names=["item", "digest1", "digest2", "bands"],
            )

    return run


def distinct_sets(items: DataFrame, bands: int, rows: int) -> DataFrame:
    """``item``, ``first`` (the smallest item with an equal set), ``copies`` and ``bands``.

    ``items`` has ``item`` and ``text``; texts without a word are left out.
    """
    sketched = stored(
        items.select("item", "text").mapInArrow(
            banded(bands, rows), "item long, digest1 long, digest2 long, bands array<long>"
        ),
        "band-keys",
    )
    firsts = sketched.groupBy("digest1", "digest2").agg(F.min("item").alias("first"), F.count("*").alias("copies"))
    return sketched.join(firsts, ["digest1", "digest2"]).drop("digest1", "digest2")


def shared_bands(firsts: DataFrame) -> DataFrame:
    """``bucket``, ``item`` and bucket size ``n`` for band keys that several items share.

    Bands that gather the same items count once: small groups then come up once instead of once
    for every band that they share.
    """
    keyed = firsts.select("item", F.explode("bands").alias("bucket"))
    buckets = (
        keyed.groupBy("bucket")
        .agg(F.count("*").alias("n"), F.sum(F.xxhash64("item").cast("decimal(38,0)")).alias("members"))
        .where("n > 1")
        .groupBy("n", "members").agg(F.min("bucket").alias("bucket")).select("bucket", "n")
    )
    return keyed.join(buckets, "bucket")


def cells(members: DataFrame, block: int, bin_rows: int = 8000) -> DataFrame:
    """Deal groups (``bucket, item, n``) to bins that one task call can hold.

    A group of more than ``block`` items is split into blocks, and every pair of blocks becomes a
    cell. ``side`` is the item's block in its cell: 0 and 1, or 2 where both are the same.
    """
    blocks = F.ceil(F.col("n") / block)
    own = F.pmod(F.xxhash64("item"), blocks)
    spread = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    placed = spread.select(
        F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "item",
        F.when(F.col("own") == F.col("other"), 2).when(F.col("own") < F.col("other"), 0).otherwise(1).alias("side"),
    )
    # Cells are placed by hash; the number of bins follows the number of rows.
    rows = members.agg(F.sum(F.ceil(F.col("n") / block))).first()[0] or 0
    return placed.withColumn("bin", F.pmod("cell", F.lit(max(1, rows // bin_rows))))


def pairs_of(table: pa.Table, most: int = 200_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows that a bin's cells bring together, some at a time."""
    cell, side = table["cell"].to_numpy(), table["side"].to_numpy()
    order = np.lexsort((side, cell))
    ends = np.flatnonzero(np.diff(cell[order], append=cell[order[-1]] ^ 1)) + 1
    left, right, held = [], [], 0
    for start, end in zip(np.concatenate([[0], ends[:-1]]).tolist(), ends.tolist(), strict=True):
        rows = order[start:end]
        sides = side[rows]
        both = rows[sides == 2]
        if len(both):
            width = max(1, most // len(both))
            slabs = [(both[k : k + width], both, k) for k in range(0, len(both), width)]
        else:
            first, second = rows[sides == 0], rows[sides == 1]
            width = max(1, most // max(1, len(second)))
            slabs = [(first[k : k + width], second, None) for k in range(0, len(first), width)]
        for a, b, offset in slabs:
            i, j = np.repeat(np.arange(len(a)), len(b)), np.tile(np.arange(len(b)), len(a))
            if offset is not None:
                i, j = i[j > i + offset], j[j > i + offset]
            left.append(a[i])
            right.append(b[j])
            held += len(i)
            if held >= most:
                yield np.concatenate(left), np.concatenate(right)
                left, right, held = [], [], 0
    if held:
        yield np.concatenate(left), np.concatenate(right)


def forest(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """The smallest connected row for each of ``size`` rows."""
    root = np.arange(size)
    while len(left):
        low = np.minimum(root[left], root[right])
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        while (root[root] != root).any():
            root = root[root]
        apart = root[left] != root[right]
        left, right = left[apart], right[apart]
    return root


def exact_links(threshold: float) -> Callable:
    """Verify a bin's pairs by exact Jaccard similarity of their sets.

    Returns one row per item and bin: how many partners it has there, and one item that it is
    connected with. Common elements are counted for whole blocks at once by a matrix product.
    """

    def verify(table: pa.Table) -> pa.Table:
        items, cell, side = (table[c].to_numpy() for c in ("item", "cell", "side"))
        sets = [np.frombuffer(b, np.uint64) for b in table["runs"].to_pylist()]
        sizes = np.array([len(s) for s in sets], np.float64)
        order = np.argsort(cell, kind="stable")
        links, left, right = np.zeros(len(items), np.int64), [], []
        for rows in np.split(order, np.flatnonzero(np.diff(cell[order])) + 1):
            a, b = (rows[side[rows] == 0], rows[side[rows] == 1]) if side[rows[0]] != 2 else (rows, rows)
            if not len(a) or not len(b) or len(rows) < 2:
                continue
            values, at = np.unique(np.concatenate([sets[r] for r in rows]), return_inverse=True)
            owner = np.repeat(np.arange(len(rows)), sizes[rows].astype(np.int64))
            place = np.full(len(items), -1)
            place[rows] = np.arange(len(rows))
            common = np.zeros((len(a), len(b)), np.float64)
            width = max(64, 4_000_000 // len(rows))
            by_value = np.argsort(at, kind="stable") if len(values) > width else None
            for start in range(0, len(values), width):
                if by_value is None:
                    which, who = at, owner
                else:
                    low, high = np.searchsorted(at, [start, start + width], sorter=by_value)
                    which, who = at[by_value[low:high]] - start, owner[by_value[low:high]]
                held = np.zeros((len(rows), min(width, len(values) - start)), np.float32)
                held[who, which] = 1
                common += held[place[a]] @ held[place[b]].T
            near = common >= threshold * (sizes[a][:, None] + sizes[b][None, :] - common) - 1e-9
            if a is b:
                np.fill_diagonal(near, False)
            i, j = np.nonzero(near)
            left.append(a[i])
            right.append(b[j])
            links[a] += near.sum(axis=1)
            if a is not b:
                links[b] += near.sum(axis=0)
        if left:
            root = forest(np.concatenate(left), np.concatenate(right), len(items))
        else:
            root = np.arange(len(items))
        found = links > 0
        return pa.table({"item": items[found], "other": items[root[found]], "links": links[found]})

    return verify
