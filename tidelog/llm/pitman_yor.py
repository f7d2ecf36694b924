"""Scoring texts with a hierarchical Pitman-Yor language model over words.

The model is a Chinese restaurant franchise. Each word seen before another is a context with a
restaurant of its own; its customers are the words that followed. All contexts share one parent
restaurant, where every table of a child is a customer, and whose parent in turn is the uniform
distribution over the vocabulary and one unknown word.

Only the number of tables at which a context serves a word is needed, and Gibbs sampling draws
it from its distribution given everything else. The random number of a draw is a hash of the
context, the word and the sweep, so every task that meets the pair draws the same tables. What
tasks must tell each other is therefore small: first how often words and pairs occur, then, after
each sweep, how many tables each word has as a context and as a dish. The score averages the
predictive probabilities over the sweeps.

Documents are encoded once into chunks of word numbers. For each question a chunk sends its
distinct keys, split by hash into buckets, and gets one answer per key. A frequent word or pair
is one key of each chunk, so it makes no bucket large.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.llm.storage import stored
from tidelog.llm.words import distinct, mixed, pieces, text_words

END = np.uint64(0xE0D)  # follows every text, and so precedes the first word of the next
CHUNK_BYTES = 8_000_000
BUCKET_KEYS = 2_000_000
TABLED = 32  # customers up to which table counts are drawn from exact distributions
MASSES = np.exp2(np.arange(-40, 21) / 2.0)  # steps in which the weight of a new table is rounded

# What a chunk notes of each text: that it is learned from, and that it has no id.
LEARNED, NO_ID = np.uint8(1), np.uint8(2)
CHUNK = "chunk long, ids binary, learned binary, lengths binary, words binary, tokens binary"
REQUEST = "kind int, bucket long, chunk long, keys binary, amounts binary"
ANSWER = "kind int, bucket long, chunk long, values binary, total double, distinct double, once double, twice double"


@dataclass(frozen=True)
class Level:
    """Discount and strength of the restaurants of one level."""

    discount: float
    strength: float

    @staticmethod
    def from_counts(once: float, twice: float, strength: float) -> Level:
        """The usual estimate of the discount from how many counts are one and two."""
        return Level(min(0.95, max(0.1, once / (once + 2 * twice))) if once else 0.5, strength)


def packed(values: np.ndarray) -> bytes:
    """An array as compressed bytes; the bytes of equal weight stand together."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.dtype.itemsize).T
    return zstandard.compress(np.ascontiguousarray(planes).tobytes(), 1)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).reshape(-1)


def packed_keys(keys: np.ndarray) -> bytes:
    return packed(np.diff(keys, prepend=np.uint64(0)))


def unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data, np.uint64), dtype=np.uint64)


def chunks_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode documents; the chunk's number is set later, as these are not known to each other."""
    held: list[tuple] = []
    size = 0

    def flush() -> pa.RecordBatch:
        ids, learned, hashes, lengths = (np.concatenate(part) for part in zip(*held, strict=True))
        words, tokens = np.unique(hashes, return_inverse=True)
        made = [0, packed(ids), packed(learned), packed(lengths), packed_keys(words), packed(tokens.astype(np.uint32))]
        held.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array([v], pa.int64() if k == 0 else pa.binary()) for k, v in enumerate(made)],
            names=["chunk", "ids", "learned", "lengths", "words", "tokens"],
        )

    for batch in pieces(batches, "text", 1_000_000):
        hashes, counts = text_words(batch.column("text").to_pylist())
        with_end = np.insert(hashes, np.cumsum(counts), END)
        ids = batch.column("doc_id")
        learned = batch.column("learned").to_numpy(zero_copy_only=False).astype(np.uint8)
        learned |= ids.is_null().to_numpy(zero_copy_only=False).astype(np.uint8) * NO_ID
        held.append((ids.fill_null(0).to_numpy(zero_copy_only=False), learned, with_end, counts + 1))
        size += batch.column("text").nbytes
        if size >= CHUNK_BYTES:
            yield flush()
            size = 0
    if held:
        yield flush()


@dataclass
class Chunk:
    """A decoded chunk: ``words`` are sorted hashes, ``pairs`` the distinct (context, word) pairs."""

    row: dict

    def __post_init__(self) -> None:
        self.words = unpacked_keys(self.row["words"])
        self.tokens = unpacked(self.row["tokens"], np.uint32)
        self.lengths = unpacked(self.row["lengths"], np.int64)
        end = np.searchsorted(self.words, END)
        before = np.concatenate([[end], self.tokens[:-1]]).astype(np.uint64)
        joined = (before << np.uint64(32)) | self.tokens
        if self.row.get("counts") is None:
            self.pairs, self.at = np.unique(joined, return_inverse=True)
        else:
            self.pairs, self.joined = distinct(joined), joined
        self.context = (self.pairs >> np.uint64(32)).astype(np.int64)
        self.word = (self.pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)
        self.keys = mixed(self.words[self.context] * np.uint64(3) + mixed(self.words[self.word]))


def _asked(kind: int, chunk: int, keys: np.ndarray, amounts: np.ndarray, buckets: int) -> list[tuple]:
    """Rows that ask about sorted ``keys``, a row per bucket of the key space."""
    width = 2**64 // buckets + 1
    cuts = np.searchsorted(keys, np.array([b * width for b in range(1, buckets)], np.uint64))
    parts = zip(np.split(keys, cuts), np.split(amounts, cuts), strict=True)
    return [(kind, b, chunk, packed_keys(k), packed(a)) for b, (k, a) in enumerate(parts) if len(k)]


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(batch.num_rows):
            yield batch.slice(at, 1).to_pylist()[0]


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "double": pa.float64()}
    fields = [field.split() for field in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[] for _ in fields]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields, strict=True)],
        names=[name for name, _ in fields],
    )


def count_requests(buckets: int) -> Callable:
    """Ask how often the chunk's words (kind 0) and pairs (kind 1) occur in all learned texts."""

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            chunk = Chunk(row)
            learned = np.repeat(unpacked(row["learned"], np.uint8) & LEARNED, chunk.lengths)
            seen = np.bincount(chunk.tokens, learned, len(chunk.words)).astype(np.int64)
            yield _batch(_asked(0, row["chunk"], chunk.words, seen, buckets), REQUEST)
            together = np.bincount(chunk.at, learned, len(chunk.pairs)).astype(np.int64)
            order = np.argsort(chunk.keys)
            yield _batch(_asked(1, row["chunk"], chunk.keys[order], together[order], buckets), REQUEST)

    return ask


def _totals(table: pa.Table, width: int) -> tuple[list[dict], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bucket's rows by chunk, its distinct keys, where each asked key is, and summed amounts."""
    rows = sorted(table.to_pylist(), key=lambda row: row["chunk"])
    keys, first, at = np.unique(
        np.concatenate([unpacked_keys(r["keys"]) for r in rows]), return_index=True, return_inverse=True
    )
    amounts = np.concatenate([unpacked(r["amounts"], np.int64).reshape(-1, width) for r in rows])
    summed = np.stack([np.bincount(at, amounts[:, k], len(keys)) for k in range(width)], axis=1)
    return rows, keys, first, at, summed


def _answered(rows: list[dict], values: np.ndarray, figures: tuple[float, float, float, float]) -> pa.Table:
    """One answer row per asking row; the bucket's ``figures`` stand on the first."""
    lengths = [len(unpacked_keys(r["keys"])) for r in rows]
    made = [
        (row["kind"], row["bucket"], row["chunk"], packed(part), *(figures if k == 0 else (0.0,) * 4))
        for k, (row, part) in enumerate(zip(rows, np.split(values, np.cumsum(lengths)[:-1]), strict=True))
    ]
    return pa.Table.from_batches([_batch(made, ANSWER)])


def add_counts(table: pa.Table) -> pa.Table:
    """Answer with twice the count, plus one for the chunk that is to speak for the key."""
    rows, _, first, at, summed = _totals(table, 1)
    counts = summed[:, 0].astype(np.int64)
    values = counts[at] * 2
    values[first] += 1
    return _answered(rows, values, (counts.sum(), (counts > 0).sum(), (counts == 1).sum(), (counts == 2).sum()))


def _table_distributions(discount: float) -> np.ndarray:
    """Cumulative distribution of the number of tables, by customers and rounded mass.

    ``ways[n, t]`` is the weight of all seatings of n customers at t tables.
    """
    ways = np.zeros((TABLED + 1, TABLED + 1))
    ways[1, 1] = 1.0
    for n in range(1, TABLED):
        tables = np.arange(1, TABLED + 1)
        ways[n + 1, 1:] = ways[n, :-1] + np.maximum(n - discount * tables, 0) * ways[n, 1:]
    chances = ways[:, None, 1:] * MASSES[None, :, None] ** np.arange(TABLED)
    chances[0, :, 0] = 1.0
    return np.cumsum(chances, axis=2) / chances.sum(axis=2, keepdims=True)


def draw_tables(customers: np.ndarray, mass: np.ndarray, keys: np.ndarray, sweep: int, discount: float) -> np.ndarray:
    """Draw at how many tables each dish is served.

    ``mass`` is the weight of a new table against one customer. Beyond the first ``TABLED``
    customers of a dish, the expected number of further tables is added, rounded at random.
    """
    tables = np.minimum(customers, 1).astype(np.int64)
    many = np.flatnonzero(customers > 1)
    if not len(many):
        return tables
    chance = (mixed(keys[many] + np.uint64(7919 * sweep + 1)) >> np.uint64(11)) / 2.0**53
    n, weight = customers[many], np.maximum(mass[many], 1e-12)
    step = np.clip(np.rint(np.log2(weight) * 2) + 40, 0, len(MASSES) - 1).astype(np.int64)
    limits = _table_distributions(discount)
    drawn = np.ones(len(many), np.int64)
    open_rows = np.arange(len(many))
    for t in range(TABLED - 1):
        few = np.minimum(n[open_rows], TABLED)
        open_rows = open_rows[chance[open_rows] > limits[few, step[open_rows], t]]
        if not len(open_rows):
            break
        drawn[open_rows] += 1
    further = np.where(n > TABLED, weight * np.log((n + weight) / (np.minimum(n, TABLED) + weight)), 0.0)
    tables[many] = np.minimum(n, drawn + np.floor(further + (chance * 977) % 1.0)).astype(np.int64)
    return tables


@dataclass(frozen=True)
class Figures:
    """What all tasks know of the corpus: learned tokens, distinct words, and both levels."""

    tokens: float
    distinct: float
    contexts: Level
    parent: Level


class Seating:
    """The chunk's share of the franchise through its sweeps."""

    def __init__(self, row: dict, known: Figures):
        self.chunk, self.known = Chunk(row), known
        parts = {kind: [] for kind in (0, 1)}
        for answer in sorted(row["counts"], key=lambda x: x["bucket"]):
            parts[answer["kind"]].append(unpacked(answer["values"], np.int64))
        seen = np.concatenate(parts[0])
        self.count, self.speaks_word = seen >> 1, (seen & 1).astype(bool)
        together = np.empty(len(self.chunk.pairs), np.int64)
        together[np.argsort(self.chunk.keys)] = np.concatenate(parts[1])
        self.together, self.speaks = together >> 1, (together & 1).astype(bool)
        # Before the first sweep: word frequencies, and the usual growth of tables with customers.
        self.parent_chance = (self.count + 0.5) / (known.tokens + 0.5 * (known.distinct + 1))
        self.open_tables = self.count.astype(float) ** known.contexts.discount

    def draw(self, sweep: int) -> np.ndarray:
        level, chunk = self.known.contexts, self.chunk
        mass = (level.strength + level.discount * self.open_tables)[chunk.context] * self.parent_chance[chunk.word]
        return draw_tables(self.together, mass, chunk.keys, sweep, level.discount)

    def take(self, values: list[dict], sums: tuple[float, float]) -> None:
        """Take in the totals of a sweep: tables by context and by dish, and parent tables."""
        answers = sorted(values, key=lambda x: x["bucket"])
        totals = np.concatenate([unpacked(x["values"], np.int64).reshape(-1, 3) for x in answers])
        customers, tables = sums
        level = self.known.parent
        self.open_tables = totals[:, 0].astype(float)
        rest = (level.strength + level.discount * tables) / (self.known.distinct + 1)
        self.parent_chance = (totals[:, 1] - level.discount * totals[:, 2] + rest) / (level.strength + customers)

    def chances(self, tables: np.ndarray) -> np.ndarray:
        """Predictive probability of every pair, given this sweep's tables and totals."""
        level, chunk = self.known.contexts, self.chunk
        known = np.maximum(self.together - level.discount * tables, 0.0)
        new = (level.strength + level.discount * self.open_tables)[chunk.context] * self.parent_chance[chunk.word]
        return (known + new) / (level.strength + self.count[chunk.context])


def replay(seating: Seating, sums: list[tuple[float, float]]) -> Iterator[np.ndarray]:
    """Bring the seating through each sweep whose totals are known; yields the tables drawn."""
    row = seating.chunk.row
    for sweep, total in enumerate(sums):
        tables = seating.draw(sweep)
        seating.take(row[f"sweep{sweep}"], total)
        yield tables


def sweep_requests(known: Figures, sums: list[tuple[float, float]], buckets: int) -> Callable:
    """Draw tables for the next sweep and report those of the pairs this chunk speaks for."""

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            seating = Seating(row, known)
            for _ in replay(seating, sums):
                pass
            tables = seating.draw(len(sums)) * seating.speaks
            size = len(seating.chunk.words)
            by_context = np.bincount(seating.chunk.context, tables, size)
            by_dish = np.bincount(seating.chunk.word, tables, size)
            amounts = np.stack([by_context, by_dish], axis=1).astype(np.int64)
            # Two numbers a key: a row of the array is split and packed as one value.
            width = 2**64 // buckets + 1
            cuts = np.searchsorted(seating.chunk.words, np.array([b * width for b in range(1, buckets)], np.uint64))
            parts = zip(np.split(seating.chunk.words, cuts), np.split(amounts, cuts), strict=True)
            yield _batch([
                (0, b, row["chunk"], packed_keys(k), packed(a.reshape(-1))) for b, (k, a) in enumerate(parts) if len(k)
            ], REQUEST)
            del seating, tables, row  # before the next chunk is decoded

    return ask


def seat_parent(known: Figures, sweep: int) -> Callable:
    """Add up the tables of every word and seat them, as customers, in the parent restaurant."""

    def add(table: pa.Table) -> pa.Table:
        rows, keys, _, at, summed = _totals(table, 2)
        customers = summed[:, 1].astype(np.int64)
        mass = np.full(len(keys), (known.parent.strength + known.parent.discount * known.distinct) / (known.distinct + 1))
        tables = draw_tables(customers, mass, keys, sweep, known.parent.discount)
        values = np.stack([summed[:, 0].astype(np.int64), customers, tables], axis=1)[at]
        lengths = np.cumsum([len(unpacked_keys(r["keys"])) for r in rows])[:-1]
        made = [
            (r["kind"], r["bucket"], r["chunk"], packed(part.reshape(-1)),
             *((float(customers.sum()), float(tables.sum()), 0.0, 0.0) if k == 0 else (0.0,) * 4))
            for k, (r, part) in enumerate(zip(rows, np.split(values, lengths), strict=True))
        ]
        return pa.Table.from_batches([_batch(made, ANSWER)])

    return add


def document_scores(known: Figures, sums: list[tuple[float, float]]) -> Callable:
    """Per document: tokens, known tokens, and log10 probabilities of both models."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            seating = Seating(row, known)
            total = sum(seating.chances(tables) for tables in replay(seating, sums))
            chunk = seating.chunk
            starts = np.cumsum(chunk.lengths) - chunk.lengths
            at = np.searchsorted(chunk.pairs, chunk.joined)
            frequency = (seating.count + 0.5) / (known.tokens + 0.5 * (known.distinct + 1))
            yield pa.RecordBatch.from_arrays([
                pa.array(unpacked(row["ids"], np.int64), mask=unpacked(row["learned"], np.uint8) & NO_ID > 0),
                pa.array(chunk.lengths),
                pa.array(np.add.reduceat((seating.count > 0)[chunk.tokens].astype(np.int64), starts)),
                pa.array(np.add.reduceat(np.log10(frequency)[chunk.tokens], starts)),
                pa.array(np.add.reduceat(np.log10(total / len(sums))[at], starts)),
            ], names=["doc_id", "n_tokens", "n_known", "base_score", "score"])
            del seating, chunk, total, at, row  # before the next chunk is decoded

    return score


def _per_chunk(answers: DataFrame, name: str) -> DataFrame:
    return answers.groupBy("chunk").agg(F.collect_list(F.struct("kind", "bucket", "values")).alias(name))


def score_texts(docs: DataFrame, learn_from: Column, sweeps: int = 2) -> DataFrame:
    """Score every text with a model of the texts for which ``learn_from`` holds.

    A text's tokens are its words (A to Z count as a to z) and one end. ``score`` is the model's
    log10 probability of the text, ``base_score`` that of smoothed word frequencies; both give
    any unknown word the chance of one unknown word. ``train_tokens`` counts all learned tokens.
    A null or empty text is an end alone. Repeated rows are learned and scored repeatedly; an
    empty table gives no rows; with nothing to learn from, every word is unknown.
    """
    chosen = docs.select("doc_id", "text", F.coalesce(learn_from, F.lit(False)).alias("learned"))
    chunks = stored(
        chosen.mapInArrow(chunks_of, CHUNK).withColumn("chunk", F.monotonically_increasing_id()), "text-chunks"
    )
    held = chunks.agg(F.sum(F.length("tokens"))).first()[0] or 0
    buckets = max(1, held // BUCKET_KEYS)
    counted = stored(
        chunks.mapInArrow(count_requests(buckets), REQUEST).groupBy("kind", "bucket").applyInArrow(add_counts, ANSWER),
        "word-counts",
    )
    found = {r["kind"]: r for r in counted.groupBy("kind").agg(
        *[F.sum(c).alias(c) for c in ("total", "distinct", "once", "twice")]).collect()}
    word, pair = (found.get(k) or {"total": 0.0, "distinct": 0.0, "once": 0.0, "twice": 0.0} for k in (0, 1))
    known = Figures(
        word["total"], word["distinct"],
        Level.from_counts(pair["once"], pair["twice"], 1.0), Level.from_counts(word["once"], word["twice"], 1.0),
    )
    state, sums = chunks.join(_per_chunk(counted, "counts"), "chunk"), []
    for sweep in range(sweeps):
        totals = stored(
            state.mapInArrow(sweep_requests(known, sums, buckets), REQUEST)
            .groupBy("kind", "bucket").applyInArrow(seat_parent(known, sweep), ANSWER),
            "table-totals",
        )
        row = totals.agg(F.sum("total"), F.sum("distinct")).first()
        sums = [*sums, (row[0] or 0.0, row[1] or 0.0)]
        state = state.join(_per_chunk(totals, f"sweep{sweep}"), "chunk")
    scored = state.mapInArrow(
        document_scores(known, sums), "doc_id long, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.withColumn("train_tokens", F.lit(int(known.tokens)).cast("bigint"))
