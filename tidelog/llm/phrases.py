"""Mining phrases whose words occur together more often than by chance, per language.

Counting runs by prefix-free parsing. Word pairs chosen by their hash cut every text into chunks;
each chunk also holds the first words of the next one. Equal texts give equal chunks, so repeated
text shrinks to one dictionary entry with a frequency. Runs of words are then counted inside the
dictionary, each weighted by its chunk's frequency. A run belongs to the chunk that owns its first
word, so no run is counted twice.

Few runs are frequent, so runs are first counted by their hashes, in a fixed number of counters that
several runs may share. Tasks exchange sorted counters, packed into about three bytes each; a row for
each run would take several times the disk. A run cannot be more frequent than its parts; counting has
three steps, each of which leaves out runs with a part that was too rare before. Counters that reached
the least count are kept as bit tables of fixed size, which may let a rare run pass but never stop a
frequent one. At last the runs in the tables are counted by their words, which is exact.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.llm.storage import stored
from tidelog.llm.words import hash_spans, mixed, pieces, windows, word_spans

MOST_WORDS = 5
LEAST_COUNT = 100
WORDS_PER_CHUNK = 40  # on average; longer chunks repeat less often, shorter ones overlap more

# The first bits of a run's hash name its counter, fewer of them its part of the counters or its bit in a table.
_PART, _BIT, _COUNTER = 10, 25, 30
_LOW = np.uint64(2**32 - 1)
_MOST_HELD = 1 << 21  # counters that a task holds before it hands them on

_BREAK = np.isin(np.arange(256), [*b".,;:!?", 10, 11, 12, 13])  # no phrase reaches across
_BLANK = _BREAK | np.isin(np.arange(256), [9, 32])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass(frozen=True)
class _Words:
    """The words of many texts: where they lie in ``data``, in which text and piece, and their hashes."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    piece: np.ndarray
    codes: np.ndarray

    @staticmethod
    def read(texts: list[bytes]) -> _Words:
        data = _LOWER[np.frombuffer(b"\n".join([*texts, b""]), np.uint8)]
        starts, ends = word_spans(data, _BLANK)
        text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, "right")
        return _Words(data, starts, ends, text, np.cumsum(_BREAK[data])[starts], hash_spans(data, starts, ends))

    def place(self) -> np.ndarray:
        """Each word's number in its text."""
        return np.arange(len(self.text)) - np.searchsorted(self.text, self.text)

    def runs(self, size: int, seeds: np.ndarray) -> np.ndarray:
        """A hash of the run of ``size`` words at each place; ``seeds`` tells the texts' languages apart."""
        codes = windows(self.codes, size)
        return mixed(codes + seeds[self.text[: len(codes)]])


def _seeds(langs: list[str]) -> np.ndarray:
    known = {lang: int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest()) for lang in set(langs)}
    return np.array([known[lang] for lang in langs], np.uint64)


def _bytes_of(column: pa.Array) -> list[bytes]:
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def _batch(schema: dict[str, pa.DataType], rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    arrays = [
        pa.array(column, pa.binary()).cast(kind) if kind == pa.string() and name != "lang" else pa.array(column, kind)
        for column, (name, kind) in zip(columns, schema.items(), strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, names=list(schema))


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The chunks of all texts with their frequencies; words are lower-case and one blank apart."""
    schema = {"lang": pa.string(), "chunk": pa.string(), "own": pa.int64(), "n": pa.int64()}
    for batch in pieces(batches, "text"):
        langs = batch.column("lang").to_pylist()
        words = _Words.read(_bytes_of(batch.column("text")))
        count = len(words.text)
        if not count:
            continue
        first = np.concatenate([[True], words.text[1:] != words.text[:-1]])
        chosen = np.concatenate([windows(words.codes, 2) % np.uint64(WORDS_PER_CHUNK) == 0, [False]])
        chosen &= np.concatenate([~first[1:], [False]])
        begin = np.flatnonzero(first | chosen)
        after = np.concatenate([begin[1:], [count]])
        text_end = np.searchsorted(words.text, words.text[begin], "right")
        end = np.minimum(after + MOST_WORDS - 1, text_end)
        # Keep the words and one separator after each.
        kept = np.zeros(len(words.data) + 1, np.int8)
        kept[words.starts] += 1
        kept[words.ends + 1] -= 1
        mask = np.cumsum(kept[:-1]).astype(bool)
        size = words.ends - words.starts + 1
        upto = np.cumsum(size)
        tidy = words.data[mask]
        tidy[upto - 1] = np.where(np.concatenate([words.piece[1:] != words.piece[:-1], [True]]), 10, 32)
        tidy = tidy.tobytes()
        spans = zip(
            words.text[begin].tolist(), (upto[begin] - size[begin]).tolist(), (upto[end - 1] - 1).tolist(),
            (after - begin).tolist(), strict=True,
        )
        found = Counter((langs[text], tidy[a:b], own) for text, a, b, own in spans)
        yield _batch(schema, [(*key, n) for key, n in found.items()])


# Runs are counted in these steps: by how many words, and the size of the parts looked up before.
_STEPS = ((range(1, 2), None), (range(2, 3), 1), (range(3, MOST_WORDS + 1), 2))


def _known(table: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Which hashes have their bit set in the table."""
    place = runs >> np.uint64(64 - _BIT)
    return (table.view(np.uint64)[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def _inside(words: _Words, own: np.ndarray, size: int) -> np.ndarray:
    """Which runs of ``size`` words lie in one piece and start with a word that their chunk owns."""
    n = max(0, len(words.text) - size + 1)
    return (words.place() < own[words.text])[:n] & (words.piece[:n] == words.piece[len(words.text) - n :])


def _highest(least: int) -> int:
    """Counters stop here; a higher count decides nothing, and low ones take less room."""
    return min(max(least, 1), 2**16 - 1)


def _packed(entries: list[np.ndarray], highest: int) -> pa.RecordBatch:
    """Add up entries, a counter above 32 bits of count each, into one row for each part of the counters."""
    ordered = np.sort(np.concatenate(entries))
    counter = ordered >> np.uint64(32)
    first = np.flatnonzero(np.concatenate([[True], counter[1:] != counter[:-1]]))
    count = np.minimum(np.add.reduceat(ordered & _LOW, first), np.uint64(highest))
    counter = counter[first].astype(np.uint32)
    edges = np.searchsorted(counter, np.arange(2**_PART + 1) << (_COUNTER - _PART))
    inside = counter & np.uint32(2 ** (_COUNTER - _PART) - 1)
    # Sorted counters share their upper bits, which the shuffle's compression then removes.
    columns = {
        "upper": (inside >> np.uint32(16)).astype(np.uint8),
        "lower": inside.astype(np.uint16),
        "n": count.astype(np.min_scalar_type(highest)),
    }
    arrays = [pa.array(np.arange(2**_PART), pa.int32())]
    for values in columns.values():
        offsets = (edges * values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
        arrays.append(pa.Array.from_buffers(pa.binary(), 2**_PART, buffers))
    return pa.RecordBatch.from_arrays(arrays, names=["part", *columns]).filter(pa.array(edges[1:] > edges[:-1]))


def _count_hashes(sizes: range, part: int | None, tables: dict[int, np.ndarray], least: int = LEAST_COUNT) -> Callable:
    """Count the hashes of runs whose parts of ``part`` words are all in their bit table."""
    highest = _highest(least)

    def entries(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        seeds = _seeds(batch.column("lang").to_pylist())
        words = _Words.read(_bytes_of(batch.column("chunk")))
        own = batch.column("own").to_numpy()
        weight = np.minimum(batch.column("n").to_numpy(), highest).astype(np.uint64)
        usual = _known(tables[part], words.runs(part, seeds)) if part else None
        for size in sizes:
            valid = _inside(words, own, size)
            for k in range(size - part + 1 if part else 0):
                valid &= usual[k : k + len(valid)]
            at = np.flatnonzero(valid)
            yield words.runs(size, seeds)[at] >> np.uint64(64 - _COUNTER) << np.uint64(32) | weight[words.text[at]]

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in pieces(batches, "chunk"):
            for found in entries(batch):
                held.append(found)
                if sum(map(len, held)) >= _MOST_HELD:
                    yield _packed(held, highest)
                    held = []
        if any(map(len, held)):
            yield _packed(held, highest)

    return count


def _frequent_bits(least: int) -> Callable:
    """Add up one part of the counters; a bit is set if any of its counters reached the least count."""
    highest = _highest(least)
    kind = np.min_scalar_type(highest)

    def add(part: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 ** (_COUNTER - _PART), np.int64)
        for batch in batches:
            for upper, lower, n in zip(*(batch.column(c).to_pylist() for c in ("upper", "lower", "n")), strict=True):
                at = np.frombuffer(upper, np.uint8).astype(np.uint32) << np.uint32(16) | np.frombuffer(lower, np.uint16)
                total[at] += np.frombuffer(n, kind)
        often = (total >= highest).reshape(-1, 2 ** (_COUNTER - _BIT)).any(axis=1)
        bits = np.packbits(often, bitorder="little").tobytes()
        number = pa.array([part[0].as_py()], pa.int32())
        yield pa.RecordBatch.from_arrays([number, pa.array([bits])], names=["part", "bits"])

    return add


def _count_words(tables: dict[int, np.ndarray]) -> Callable:
    """Count the runs that are in the bit table for their size."""
    schema = {"lang": pa.string(), "phrase": pa.string(), "n": pa.int64()}

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "chunk"):
            langs = batch.column("lang").to_pylist()
            seeds = _seeds(langs)
            words = _Words.read(_bytes_of(batch.column("chunk")))
            own, weight = batch.column("own").to_numpy(), batch.column("n").to_numpy()
            data = words.data.tobytes()
            for size in range(1, MOST_WORDS + 1):
                valid = _inside(words, own, size)
                runs = words.runs(size, seeds)
                at = np.flatnonzero(valid & _known(tables[size], runs))
                _, example, which = np.unique(runs[at], return_index=True, return_inverse=True)
                total = np.bincount(which, weight[words.text[at]], len(example)).astype(np.int64)
                at = at[example]
                spans = zip(
                    words.text[at].tolist(), words.starts[at].tolist(), words.ends[at + size - 1].tolist(),
                    total.tolist(), strict=True,
                )
                yield _batch(schema, [(langs[text], data[a:b], n) for text, a, b, n in spans])

    return count


def _bit_table(counters: DataFrame, least: int) -> np.ndarray:
    """One bit for each hash that may be frequent; the table's size does not depend on their number."""
    found = counters.groupBy("part").applyInArrow(_frequent_bits(least), "part int, bits binary").toArrow()
    table = np.zeros((2**_PART, 2 ** (_BIT - _PART) // 8), np.uint8)
    for part, bits in zip(found.column("part").to_pylist(), found.column("bits").to_pylist(), strict=True):
        table[part] = np.frombuffer(bits, np.uint8)
    return table.ravel()


def _dictionary(docs: DataFrame) -> DataFrame:
    """All different chunks (``lang``, ``chunk``, ``own``: words that belong to it) and how often each occurs (``n``)."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    chunks = texts.mapInArrow(_cut, "lang string, chunk string, own long, n long")
    return stored(chunks.groupBy("lang", "chunk", "own").agg(F.sum("n").alias("n")), "phrase-chunks", "zstd")


def _frequent_runs(chunks: DataFrame, least: int) -> DataFrame:
    """Every run of up to ``MOST_WORDS`` words that occurs ``least`` times or more in a language."""
    tables: dict[int, np.ndarray] = {}
    for sizes, part in _STEPS:
        needed = {part: tables[part]} if part else {}
        schema = "part int, upper binary, lower binary, n binary"
        table = _bit_table(chunks.mapInArrow(_count_hashes(sizes, part, needed, least), schema), least)
        tables |= {size: table for size in sizes}
    counted = chunks.mapInArrow(_count_words(tables), "lang string, phrase string, n long")
    totals = counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return stored(totals.withColumn("words", F.size(F.split("phrase", " "))), "frequent-runs")


def _first(words: Column) -> Column:
    """The first words of a phrase; the last ones if the number is negative."""
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), words)


def mine_phrases(docs: DataFrame, top: int = 2000, least: int = LEAST_COUNT) -> DataFrame:
    """The ``top`` phrases of two to five words of every language, best first.

    Words are separated by blanks, A to Z count as a to z, and phrases do not reach across line ends
    or ``. , ; : ! ?``. With ``a`` occurrences of the phrase, ``l`` and ``r`` of its two parts and ``n``
    words in all, a cut scores floor(1000 * a * n / (l * r)); the lowest-scoring cut counts, the
    earliest of equal ones. Phrases under ``least`` occurrences are left out, and so are those that only
    occur inside one longer phrase. Ties go to the more frequent phrase, then to the first in byte order.

    Texts without a language count as ``und``. Null and empty texts have no words; repeated rows count
    each time; other columns are ignored. Languages without phrases have no rows.
    """
    chunks = _dictionary(docs)
    runs = _frequent_runs(chunks, least)
    words = chunks.groupBy("lang").agg(F.sum(F.col("n") * F.col("own")).alias("words_in_all"))
    phrases = runs.where("words > 1").withColumnRenamed("n", "a")
    # Any longer phrase with the same count also makes one with a single word more.
    longer = phrases.where("words > 2")
    inner = [_first(F.col("words") - 1), _first(1 - F.col("words"))]
    covered = longer.select("lang", F.explode(F.array(*inner)).alias("phrase"), "a").distinct()
    cuts = phrases.join(covered, ["lang", "phrase", "a"], "left_anti").select(
        "lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")
    )
    cuts = cuts.withColumn("left", _first(F.col("k"))).withColumn("right", _first(F.col("k") - F.col("words")))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(runs.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    whole = "cast({} as decimal(38, 0))"
    scored = cuts.join(words, "lang").withColumn(
        "score",
        F.expr(f"({whole.format('a')} * words_in_all * 1000) div ({whole.format('l')} * r)"),
    )
    best = scored.groupBy("lang", "phrase", "a", F.col("words_in_all").alias("n")).agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")
    )
    listed = best.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    # Ranking in many parts first leaves few rows of even the largest language for the last ranking.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    for group in (["lang", F.pmod(F.hash("phrase"), F.lit(64))], ["lang"]):
        ranked = listed.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
        listed = ranked.where(F.col("rank") <= top)
    return listed.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
