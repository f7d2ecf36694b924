"""Finding passages that are repeated across documents, whatever their lines.

Every line with enough words is a paragraph. Paragraphs that share a band of MinHash values are
joined and verified by the exact Jaccard similarity of their word runs; of each component of
verified links, all paragraphs but the first are marked for removal.

Passages that are repeated word for word are also found inside longer lines and across short
ones: every text is sampled at runs of words chosen by their content, so that copies are sampled
at the same words, and neighbouring runs that occur elsewhere are merged. Both ways keep the copy
that comes first by document and place, so something is always left of what is cut.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.llm import measures
from tidelog.llm.components import components
from tidelog.llm.shingles import THRESHOLD, cells, distinct_sets, exact_links, shared_bands, shingle_sets
from tidelog.llm.storage import stored
from tidelog.llm.words import pieces, text_words, windows
from tidelog.operators.joins import join_small

SHORTEST = 20
RECALL = 0.995
# Passages inside lines are found by equal runs of so many words. Of STEP runs in a row, the one with
# the smallest hash is sampled, so equal passages of RUN + STEP - 1 words share a sampled run. A passage
# with one word changed in every 45, which is a similarity of 0.8, still has such a part unchanged.
RUN = 16
STEP = 9
AROUND = STEP - 1  # words before and after a sampled run that are compared one by one
FILTER_BITS = 1 << 26
_WORD = re.compile(measures.WORD)


def tuned_bands(threshold: float, recall: float, most_hashes: int = 80) -> tuple[int, int]:
    """Bands and rows: the most selective bands that still find a pair at the threshold with
    probability ``recall``, using at most ``most_hashes`` values."""
    for rows in range(most_hashes, 0, -1):
        for bands in range(1, most_hashes // rows + 1):
            if 1 - (1 - threshold**rows) ** bands >= recall:
                return bands, rows
    raise ValueError("no banding of so few values reaches this recall")


def paragraphs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``doc_id``, ``paragraph`` (line number from 0), ``item`` (a hash of both) and ``text``."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("paragraph", "text"))
    long_enough = lines.where(F.length("text") >= 2 * shortest - 1).where(measures.word_count(F.col("text")) >= shortest)
    return long_enough.withColumn("item", F.xxhash64("doc_id", "paragraph"))


def whole_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text", 1_000_000):
        sets = [s.tobytes() for s in shingle_sets(batch.column("text").to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column("item"), pa.array(sets, pa.binary())], names=["item", "runs"])


def repeated_paragraphs(docs: DataFrame, threshold: float = THRESHOLD, shortest: int = SHORTEST) -> DataFrame:
    """Every paragraph that has near copies, with the one that is kept in its place.

    ``keeper_doc`` and ``keeper_paragraph`` name the first paragraph of the component by document
    and line; ``removed`` is false for that one alone. Documents without such paragraphs do not
    occur in the result, nor do null texts. Repeated rows count once; other columns are ignored.
    """
    lines = paragraphs(docs, shortest)
    placed = stored(distinct_sets(lines, *tuned_bands(threshold, RECALL)), "distinct-paragraphs")
    firsts = placed.where("item = first").select("item", "bands").dropDuplicates(["item"])
    members = stored(shared_bands(firsts), "shared-paragraph-bands")
    sets = stored(
        join_small(lines.select("item", "text"), members.select("item").distinct(), ["item"])
        .mapInArrow(whole_sets, "item long, runs binary").dropDuplicates(["item"]),
        "paragraph-sets",
    )
    verified = (
        cells(members, block=512).join(sets, "item")
        .groupBy("bin").applyInArrow(exact_links(threshold), "item long, other long, links long")
    )
    groups = stored(
        components(verified.select(F.col("item").alias("low"), F.col("other").alias("high"))), "paragraph-groups"
    )
    grouped = join_small(
        placed.select("item", "first", "copies"), groups.withColumnRenamed("item", "first"), ["first"], "left"
    ).where("copies > 1 or component is not null")
    repeated = stored(
        join_small(
            lines.select("doc_id", "paragraph", "item", measures.word_count(F.col("text")).alias("n_words")),
            grouped.select("item", F.coalesce("component", "first").alias("component")).distinct(), ["item"],
        ).distinct(),
        "repeated-paragraphs",
    )
    keepers = repeated.groupBy("component").agg(
        F.min(F.struct("doc_id", "paragraph")).alias("keeper"), F.count("*").alias("repeats")
    ).where("repeats > 1")
    same = (F.col("doc_id") == F.col("keeper.doc_id")) & (F.col("paragraph") == F.col("keeper.paragraph"))
    return join_small(repeated, keepers, ["component"]).select(
        "doc_id", "paragraph", "n_words", F.col("keeper.doc_id").alias("keeper_doc"),
        F.col("keeper.paragraph").alias("keeper_paragraph"), "repeats", (~same).alias("removed"),
    )


def sampled(runs: np.ndarray, whole: np.ndarray, step: int) -> np.ndarray:
    """Places of the runs that are smallest among some ``step`` neighbours.

    ``whole`` marks the runs within one text. Any ``step`` runs in a row have a sampled one, and
    which one depends on nothing but their words.
    """
    last = np.iinfo(np.uint64).max
    padded = np.full(len(runs) + 2 * (step - 1), last, np.uint64)
    padded[step - 1 : step - 1 + len(runs)] = np.where(whole, runs, last)
    least = np.lib.stride_tricks.sliding_window_view(padded, step).min(axis=1)
    highest = np.lib.stride_tricks.sliding_window_view(least, step).max(axis=1)
    return np.flatnonzero(whole & (runs == highest))


def counted_runs(width: int) -> Callable:
    """Sampled runs of the texts and how often each occurs."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words, counts = text_words(batch.column("text").to_pylist())
            runs = windows(words, width)
            owner = np.repeat(np.arange(len(counts)), counts)
            at = sampled(runs, owner[: len(runs)] == owner[width - 1 :], STEP) if len(runs) else []
            found, n = np.unique(runs[at], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["run", "n"])

    return run


def shared_runs(docs: DataFrame, width: int) -> np.ndarray:
    """A bit table of the runs that occur more than once; its size does not depend on their number.

    A few other runs have their bit set too. They are sorted out later.
    """
    counted = docs.select("text").mapInArrow(counted_runs(width), "run long, n long")
    often = counted.groupBy("run").agg(F.sum("n").alias("n")).where("n > 1")
    place = often.select(F.pmod("run", F.lit(FILTER_BITS)).alias("place"))
    bit = F.expr("shiftleft(1L, cast(place & 63 as int))")
    cells = place.groupBy(F.shiftright("place", 6).alias("cell")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[cells.column("cell").to_numpy()] = cells.column("bits").to_numpy()
    return table


def sampled_runs(width: int, shared: np.ndarray) -> Callable:
    """Sampled runs of each text that are in the bit table, with a byte for each of the words around them, nearest lowest.

    A byte is 0 where the text has no more words, and only there.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(shared.view(np.uint8), bitorder="little").view(bool)
        for batch in pieces(batches, "text", 1_000_000):
            words, counts = text_words(batch.column("text").to_pylist())
            runs = windows(words, width)
            if not len(runs):
                continue
            owner = np.repeat(np.arange(len(counts)), counts)
            at = sampled(runs, owner[: len(runs)] == owner[width - 1 :], STEP)
            at = at[bits[runs[at] % np.uint64(len(bits))]]
            marks = words % np.uint64(255) + np.uint64(1)
            before, after = np.zeros(len(at), np.uint64), np.zeros(len(at), np.uint64)
            for k in range(AROUND):
                for sums, place in ((before, at - 1 - k), (after, at + width + k)):
                    near = np.clip(place, 0, len(words) - 1)
                    inside = (near == place) & (owner[near] == owner[at])
                    sums |= np.where(inside, marks[near], np.uint64(0)) << np.uint64(8 * k)
            starts = np.cumsum(counts) - counts
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owner[at])), pa.array((at - starts[owner[at]]).astype(np.int64)),
                 *[pa.array(values.view(np.int64)) for values in (runs[at], before, after)]],
                names=["doc_id", "place", "run", "before", "after"],
            )

    return run


def _same_words(one: Column, other: Column) -> Column:
    """How many words next to two equal runs are equal too, from the nearest on."""
    total = F.lit(0)
    for k in range(AROUND):
        mask = (1 << 8 * (k + 1)) - 1
        mask = F.lit(mask if mask < 1 << 63 else -1).cast("long")
        equal = one.bitwiseXOR(other).bitwiseAND(mask) == 0
        total += (equal & (F.shiftrightunsigned(one, 8 * k).bitwiseAND(F.lit(255)) != 0)).cast("int")
    return total


def repeated_runs(docs: DataFrame, shortest: int = SHORTEST, width: int = RUN) -> DataFrame:
    """Passages that occur word for word in another place, regardless of lines and case.

    Passages of ``width + STEP - 1`` words or more are always found, shorter ones down to ``width``
    words only by chance. An edited passage is found by its unchanged parts. ``first_word`` (from 0) and ``n_words`` say where the
    passage is; ``keeper_doc`` and ``keeper_word`` where its first words come first. ``repeats``
    is the number of copies of its most frequent part. Of words that repeat within a text at once, the
    first ``shortest`` stay. ``removed`` is false for the passages that
    come first. A copy that overlaps its own first place is part of it.
    """
    runs = stored(
        docs.select("doc_id", "text").mapInArrow(
            sampled_runs(width, shared_runs(docs, width)), "doc_id long, place long, run long, before long, after long"
        ),
        "sampled-runs",
    )
    shared = stored(
        runs.groupBy("run").agg(
            F.min(F.struct("doc_id", "place", "before", "after")).alias("keeper"),
            F.max(F.struct("doc_id", "place")).alias("last"), F.count("*").alias("repeats"),
        ).where("struct(keeper.doc_id, keeper.place) <> last").drop("last"),
        "shared-runs",
    )
    own_text = F.col("doc_id").eqNullSafe(F.col("keeper.doc_id"))
    kept_end = F.when(own_text, F.col("keeper.place") + shortest).otherwise(0)
    removed = ~own_text | (F.col("place") >= kept_end)
    before, after = (_same_words(F.col(c), F.col(f"keeper.{c}")) for c in ("before", "after"))
    start = F.when(removed, F.greatest(F.col("place") - before, kept_end)).otherwise(F.col("place"))
    spans = runs.join(shared, "run").select(
        "doc_id", "repeats", removed.alias("removed"), start.alias("start"),
        (F.col("place") + width + F.when(removed, after).otherwise(0)).alias("end"),
        F.col("keeper.doc_id").alias("keeper_doc"),
        (F.col("keeper.place") - F.col("place") + start).alias("keeper_word"),
    )
    in_order = Window.partitionBy("doc_id", "removed").orderBy("start", "end")
    reach = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    passage = F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    return (
        spans.withColumn("opens", F.coalesce(F.col("start") > reach, F.lit(True)).cast("int"))
        .withColumn("passage", passage)
        .groupBy("doc_id", "removed", "passage").agg(
            F.min(F.struct("start", "keeper_doc", "keeper_word")).alias("first"), F.max("end").alias("end"),
            F.max("repeats").alias("repeats"),
        )
        .select(
            "doc_id", F.col("first.start").alias("first_word"), (F.col("end") - F.col("first.start")).alias("n_words"),
            "first.keeper_doc", "first.keeper_word", "repeats", "removed",
        )
    )


def repeated_passages(docs: DataFrame, threshold: float = THRESHOLD, shortest: int = SHORTEST) -> DataFrame:
    """Repeated paragraphs, and passages repeated word for word inside or across lines.

    ``paragraph`` and ``keeper_paragraph`` are set for the former, ``first_word`` and
    ``keeper_word`` for the latter. The two can overlap.
    """
    return repeated_paragraphs(docs, threshold, shortest).unionByName(
        repeated_runs(docs, shortest), allowMissingColumns=True
    )


def cut_text(text: str | None, lines: list[int] | None, spans: list[tuple[int, int]] | None) -> str | None:
    """``text`` without the given lines and the given spans of words (first, end)."""
    if text is None or not (lines or spans):
        return text
    cut_lines, left, at = set(lines or ()), [], 0
    for number, line in enumerate(text.split("\n")):
        words = [word.start() for word in _WORD.finditer(line)]
        here = [(max(a - at, 0), min(b - at, len(words))) for a, b in spans or ()]
        here = sorted((a, b) for a, b in here if a < b)
        at += len(words)
        if number in cut_lines:
            continue
        for a, b in reversed(here):
            line = line[: words[a]] + (line[words[b] :] if b < len(words) else "")
        if not here or _WORD.search(line):
            left.append(line)
    return "\n".join(left)


def without_repeats(docs: DataFrame, threshold: float = THRESHOLD, shortest: int = SHORTEST) -> DataFrame:
    """``docs`` with the marked passages cut out of ``text``; all documents and columns stay."""
    span = F.struct(F.col("first_word").alias("first"), (F.col("first_word") + F.col("n_words")).alias("end"))
    cut = (
        repeated_passages(docs, threshold, shortest).where("removed")
        .groupBy("doc_id").agg(
            F.collect_set("paragraph").alias("cut_paragraphs"),
            F.collect_list(F.when(F.col("first_word").isNotNull(), span)).alias("cut_words"),
        )
    )
    text = F.udf(lambda *row: cut_text(*row), "string")("text", "cut_paragraphs", "cut_words")
    return join_small(docs, cut, ["doc_id"], "left").withColumn("text", text).select(*docs.columns)
