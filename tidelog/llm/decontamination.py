"""Finding passages of test items in training texts, edited copies included.

For each test item, the rarest word runs of all its parts are its seeds. Where a training text
has a seed, the passage around it is aligned with the item by the Smith-Waterman method, which
allows for changed, added and left-out words. The score is the alignment's share of the best
possible one. A long passage counts even if it is a small share of its item.

Test items are the query set: they go to all tasks in blocks of bounded size, and every text is
held against every block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm.words import pieces, text_words, windows

SEED_WORDS = 3
PART = 6  # of so many runs in a row, the rarest is a seed
LEAST_SCORE = 0.5
ENOUGH_WORDS = 25  # an alignment worth so many matched words counts whatever its share
ITEMS_PER_BLOCK = 20_000
MATCH, OTHER, GAP = 1.0, -0.5, -0.75


@dataclass(frozen=True)
class Items:
    """A block of test items: ids, word hashes of each, and the seeds with their places."""

    ids: list[int | None]
    words: list[np.ndarray]
    seeds: np.ndarray  # sorted
    item: np.ndarray  # whose seed it is
    place: np.ndarray  # at which word


def wording(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Words of the texts and their number in each, without regard to case and punctuation."""
    return text_words([text and text.lower() for text in texts], marks=False)


def runs_of(words: list[np.ndarray]) -> list[np.ndarray]:
    return [windows(w, SEED_WORDS) for w in words]


def text_runs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of a batch, where each text starts, and runs with a mark for those within one text."""
    words, counts = wording(batch.column("text").to_pylist())
    owner = np.repeat(np.arange(len(counts)), counts)
    runs = windows(words, SEED_WORDS)
    whole = owner[: len(runs)] == owner[SEED_WORDS - 1 :] if len(runs) else np.empty(0, bool)
    return words, counts, runs, whole


def count_item_runs(known: np.ndarray) -> Callable:
    """How many times each of the sorted runs ``known`` occurs in the texts."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(known), np.int64)
        for batch in pieces(batches, "text", 1_000_000):
            _, _, runs, whole = text_runs(batch)
            at = np.minimum(np.searchsorted(known, runs), len(known) - 1)
            found += np.bincount(at[whole & (known[at] == runs)], minlength=len(known))
        met = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(found[met])], names=["run", "n"])

    return count


def rare_seeds(runs: list[np.ndarray], frequency: dict[int, int], known: np.ndarray) -> list[np.ndarray]:
    """Places of each item's seeds: the rarest run among every ``PART`` neighbours."""
    counts = np.array([frequency.get(k, 0) for k in range(len(known))], np.int64)
    chosen = []
    for own in runs:
        rarity = counts[np.searchsorted(known, own)]
        parts = range(max(1, len(own) - PART + 1)) if len(own) else ()
        chosen.append(np.unique([k + int(np.argmin(rarity[k : k + PART])) for k in parts]).astype(np.int64))
    return chosen


def align(items: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best local alignment score of each item with its passage, and where it ends in both.

    Rows are pairs; 0 pads items and 1 pads passages, so that padding never matches. Going
    through the item word by word, gaps along the passage come from a running maximum.
    """
    n, width = passages.shape
    slope = -GAP * np.arange(1, width + 1, dtype=np.float32)
    score = np.zeros((n, width + 1), np.float32)
    best, row, column = np.zeros(n, np.float32), np.zeros(n, np.int64), np.zeros(n, np.int64)
    for k in range(items.shape[1]):
        same = np.where(passages == items[:, k : k + 1], np.float32(MATCH), np.float32(OTHER))
        fresh = np.maximum(np.maximum(score[:, :-1] + same, score[:, 1:] + np.float32(GAP)), 0)
        score[:, 1:] = np.maximum.accumulate(fresh + slope, axis=1) - slope
        at = score[:, 1:].argmax(axis=1)
        top = score[np.arange(n), at + 1]
        better = top > best + 1e-4
        best[better], row[better], column[better] = top[better], k + 1, at[better] + 1
    return best, row, column


def _padded(parts: list[np.ndarray], filler: int) -> np.ndarray:
    out = np.full((len(parts), max(len(p) for p in parts)), filler, np.uint64)
    for row, part in zip(out, parts, strict=True):
        row[: len(part)] = part
    return out


def leaks_of(items: Items, least: float, enough: float) -> Callable:
    """Align every seeded passage of the texts; keep the best one of each text and item."""

    def candidates(runs: np.ndarray, whole: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Distinct (text, item, start of the passage), in steps of half an item."""
        low, high = np.searchsorted(items.seeds, runs), np.searchsorted(items.seeds, runs, "right")
        hit = np.flatnonzero(whole & (high > low))
        times = high[hit] - low[hit]
        seed = np.repeat(low[hit] - np.cumsum(times) + times, times) + np.arange(times.sum())
        at, item = np.repeat(hit, times), items.item[seed]
        step = np.array([max(4, len(w) // 2) for w in items.words], np.int64)[item]
        start = (at - items.place[seed]) // step * step
        return np.unique(np.stack([owner[at], item, start], axis=1), axis=0)

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 1_000_000):
            words, counts, runs, whole = text_runs(batch)
            ends = np.cumsum(counts)
            owner = np.repeat(np.arange(len(counts)), counts)
            found = candidates(runs, whole, owner)
            sizes = np.array([len(w) for w in items.words], np.int64)[found[:, 1]] if len(found) else np.empty(0)
            found = found[np.argsort(sizes, kind="stable")]
            best: dict[tuple[int, int], tuple[float, int, int]] = {}
            for k in range(0, len(found), 512):
                part = found[k : k + 512]
                own = [items.words[i] for i in part[:, 1]]
                first = [max(ends[d] - counts[d], s - len(w) // 4 - 4) for (d, _, s), w in zip(part, own, strict=True)]
                last = [min(ends[d], s + len(w) * 7 // 4 + 8) for (d, _, s), w in zip(part, own, strict=True)]
                passages = [words[a:b] for a, b in zip(first, last, strict=True)]
                scores, rows, columns = align(_padded(own, 0), _padded(passages, 1))
                share = scores / np.array([len(w) * MATCH for w in own])
                kept = np.flatnonzero((share >= least) | (scores >= enough * MATCH))
                if not len(kept):
                    continue
                # From the end backwards, the same alignment ends where the passage starts.
                backwards = align(
                    _padded([own[i][: rows[i]][::-1] for i in kept], 0),
                    _padded([passages[i][: columns[i]][::-1] for i in kept], 1),
                )[2]
                for i, back in zip(kept.tolist(), backwards.tolist(), strict=True):
                    text, item = int(part[i, 0]), int(part[i, 1])
                    end = first[i] + int(columns[i]) - int(ends[text] - counts[text])
                    best[text, item] = max(best.get((text, item), (0.0, 0, 0)), (float(share[i]), int(end - back), int(end)))
            ids = batch.column("doc_id").to_pylist()
            rows = [(ids[text], items.ids[item], *what) for (text, item), what in sorted(best.items())]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)],
                names=["doc_id", "item_id", "score", "first_word", "end_word"],
            )

    return find


def find_leaks(
    docs: DataFrame, items: DataFrame, least: float = LEAST_SCORE, enough: float = ENOUGH_WORDS
) -> DataFrame:
    """``doc_id``, ``item_id``, ``score`` and the passage's words for every text with a test item.

    A text has an item if its best alignment reaches the share ``least`` of the item, or is worth
    ``enough`` matched words.

    Words are runs of letters, digits and non-ASCII characters; case does not count. ``first_word`` and ``end_word`` say where the best passage lies in the text. Items of
    fewer than ``SEED_WORDS`` words, and null texts of items, have no seed and are never found; an
    item without id is found like others. Null and
    empty texts are clean. Repeated rows give repeated results; other columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    blocks = max(1, -(-items.count() // ITEMS_PER_BLOCK))
    result = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).select("item_id", "text").collect()
        words = [wording([row["text"]])[0] for row in rows]
        runs = runs_of(words)
        known = np.unique(np.concatenate([*runs, np.empty(0, np.uint64)]))
        if not len(known):
            continue
        counted = texts.mapInArrow(count_item_runs(known), "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
        places = rare_seeds(runs, {row["run"]: row["n"] for row in counted.collect()}, known)
        seeds = np.concatenate([own[at] for own, at in zip(runs, places, strict=True)])
        order = np.argsort(seeds, kind="stable")
        owner = np.repeat(np.arange(len(words)), [len(p) for p in places])
        queries = Items(
            [row["item_id"] for row in rows], words, seeds[order], owner[order], np.concatenate(places)[order]
        )
        found = texts.mapInArrow(
            leaks_of(queries, least, enough), "doc_id long, item_id long, score double, first_word long, end_word long"
        )
        result = found if result is None else result.unionByName(found)
    if result is None:
        return docs.sparkSession.createDataFrame(
            [], "doc_id long, item_id long, score double, first_word long, end_word long"
        )
    return result
