"""Naming a text's language by rank-order profiles.

A profile lists the most frequent runs of one to three letters, most frequent first. A document
takes the language whose profile is nearest to its own by the out-of-place distance: how far
each of its runs stands from its place in the language's profile, summed up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.llm.words import pieces

PROFILE_SIZE = 300
UNKNOWN = "und"
_IS_LETTER: list[np.ndarray] = []


def _letters() -> np.ndarray:
    """For every code point, whether it is a letter; worked out once per process."""
    if not _IS_LETTER:
        _IS_LETTER.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _IS_LETTER[0]


class LetterRuns:
    """Runs of letters of several texts; blanks stand for all that is between words.

    A run is a number with 21 bits a letter, 0 being a blank. Counting works on the numbers of
    the few letters that occur in these texts, which are shorter and sort faster.
    """

    def __init__(self, texts: list[str | None]):
        joined = "\n".join((t or "").lower().replace("\n", " ") for t in texts) + "\n"
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.flatnonzero(points == 10)
        kept = np.where(_letters()[points], points, 0)
        repeated = np.zeros(len(kept), bool)
        repeated[1:] = (kept[1:] == 0) & (kept[:-1] == 0)
        places = np.cumsum(~repeated)
        self.bounds = np.concatenate([[0], places[ends]])
        kept = kept[~repeated]
        seen = np.zeros(0x110000, bool)
        seen[kept] = True
        self.alphabet = np.flatnonzero(seen)
        self.size = len(self.alphabet)
        number = np.zeros(len(seen), np.uint32 if self.size < 1600 else np.uint64)
        number[self.alphabet] = np.arange(self.size)
        self.codes = number[kept]
        self.blank = 0 if self.size and self.alphabet[0] == 0 else -1

    def of(self, start: int, end: int) -> np.ndarray:
        """All runs between two places, as numbers to the base of the alphabet's size plus one."""
        one = self.codes[start:end] + self.codes.dtype.type(1)
        base = self.codes.dtype.type(self.size + 1)
        two = one[:-1] * base + one[1:]
        three = two[:-1] * base + one[2:]
        return np.concatenate([one[one != self.blank + 1], two, three])

    def counted(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The distinct runs between two places and their counts."""
        runs, most = self.of(start, end), (self.size + 1) ** 3
        if most > 4 * len(runs):
            return np.unique(runs, return_counts=True)
        counts = np.bincount(runs, minlength=most)
        found = np.flatnonzero(counts)
        return found, counts[found]

    def named(self, runs: np.ndarray) -> np.ndarray:
        """The same runs as numbers that mean the same everywhere."""
        base, points = self.size + 1, np.concatenate([[0], self.alphabet + 1])
        runs = runs.astype(np.int64)
        return (points[runs // base**2] << 42) | (points[runs // base % base] << 21) | points[runs % base]


def count_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often every run occurs in the texts of each language."""
    for batch in pieces(batches, "text", 4_000_000):
        names = np.array(batch.column("lang").to_pylist(), object)
        texts = np.array(batch.column("text").to_pylist(), object)
        for name in sorted(set(names)):
            runs = LetterRuns(["\n".join(texts[names == name])])
            found, counts = runs.counted(0, runs.bounds[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(found), pa.string()), pa.array(runs.named(found)), pa.array(counts)],
                names=["lang", "run", "n"],
            )


def profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """The profile of every language: at most ``size`` runs, counted over all given texts."""
    counted = (
        labelled.select("lang", "text").dropna().mapInArrow(count_runs, "lang string, run long, n long")
        .groupBy("lang", "run").agg(F.sum("n").alias("n"))
    )
    ranked = counted.withColumn(
        "place", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "run"))
    ).where(F.col("place") <= size)
    found: dict[str, list[int]] = {}
    for row in ranked.orderBy("lang", "place").collect():
        found.setdefault(row["lang"], []).append(row["run"])
    return found


def nearest_profile(known: dict[str, list[int]], size: int = PROFILE_SIZE) -> Callable:
    """Name the language of every text of a batch; ties go to the first name."""
    names = sorted(known)
    runs = np.unique(np.array([run for name in names for run in known[name]], np.int64))
    places = np.full((len(runs) + 1, len(names)), -1, np.int64)
    for k, name in enumerate(names):
        places[np.searchsorted(runs, known[name]), k] = np.arange(len(known[name]))

    def distances(profile: np.ndarray) -> np.ndarray:
        at = np.searchsorted(runs, profile)
        at = np.where(runs[np.minimum(at, len(runs) - 1)] == profile, at, len(runs))
        theirs = places[at]
        out = np.where(theirs < 0, size, np.abs(theirs - np.arange(len(profile))[:, None]))
        return out.mean(axis=0) / size

    def name_all(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 1_000_000):
            letters = LetterRuns(batch.column("text").to_pylist())
            said, scores = [], []
            for start, end in zip(letters.bounds[:-1], letters.bounds[1:], strict=True):
                found, counts = letters.counted(start, end)
                if not len(found) or not names or (letters.codes[start:end] == letters.blank).all():
                    said.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                if len(found) > size:
                    least = np.partition(counts, -size)[-size]
                    found, counts = found[counts >= least], counts[counts >= least]
                called = letters.named(found)
                apart = distances(called[np.lexsort((called, -counts))][:size])
                best = int(np.argmin(apart))
                said.append(names[best])
                scores.append(1.0 - float(apart[best]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(said, pa.string()), pa.array(scores, pa.float64())],
                names=["doc_id", "lang_pred", "score"],
            )

    return name_all


def name_languages(docs: DataFrame, learn_from: Column) -> DataFrame:
    """``lang_pred`` and a closeness ``score`` (0 to 1) for every text.

    Profiles are learned from the texts for which ``learn_from`` holds and ``lang`` is known. A
    text that is null or has no letter is ``und`` with score 0, as is every text when there is
    nothing to learn from. Repeated rows are named alike; an empty table gives no rows.
    """
    known = profiles(docs.where(learn_from))
    return docs.select("doc_id", "text").mapInArrow(
        nearest_profile(known), "doc_id long, lang_pred string, score double"
    )
