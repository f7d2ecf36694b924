"""Aligning the tokens of two tokenizers over a corpus.

Both tokenizers encode every whole text. Where tokens of both end at the same byte and the next
ones begin with a space, the text is cut into windows. How the tokens inside a window correspond
depends on their ids alone, so each window is aligned once and remembered by a hash of its two id
tuples.
Inside a window, shared ends cut the tokens into groups; all tokens of a group are linked.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm.storage import stored
from tidelog.llm.words import mixed, pieces
from tidelog.operators.joins import join_small

# How byte-level vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED_WINDOWS = 500_000  # the memory starts afresh beyond; results stay the same
_SHIFT = 32  # a pair of ids is one number: the first id above so many bits, the second below


@dataclass(frozen=True)
class Encoder:
    """A tokenizer in a task: ids of texts, and the bytes that each id stands for."""

    encode: Callable[[list[str]], list[Sequence[int]]]
    token_bytes: list[bytes]


@dataclass(frozen=True)
class VocabularyFile:
    """A vocabulary read once where the job starts; tasks build their tokenizer from its bytes.

    Ranks of a byte-level vocabulary (``.tiktoken``) and SentencePiece models (``.model``) are known.
    """

    name: str
    content: bytes

    @staticmethod
    def read(path: str) -> VocabularyFile:
        if not path.endswith((".tiktoken", ".model")):
            raise ValueError(f"unknown kind of vocabulary: {path}")
        with open(path, "rb") as file:
            return VocabularyFile(os.path.basename(path), file.read())

    def encoder(self) -> Encoder:
        return _byte_level(self.content) if self.name.endswith(".tiktoken") else _pieces(self.content)


@lru_cache(4)
def _byte_level(content: bytes) -> Encoder:
    """Encodes a space and the text; strings of special tokens are plain text."""
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(texts: list[str]) -> list[Sequence[int]]:
        return [encoding.encode_to_numpy(f" {text}", disallowed_special=()) for text in texts]

    return Encoder(encode, sorted(ranks, key=ranks.get))


@lru_cache(4)
def _pieces(content: bytes) -> Encoder:
    """Encodes the text; the model itself puts a space before it."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    names = [model.id_to_piece(k) for k in range(model.vocab_size())]
    token_bytes = [
        bytes([int(name[3:5], 16)]) if model.is_byte(k) else name.replace("▁", " ").encode()
        for k, name in enumerate(names)
    ]
    return Encoder(lambda texts: model.encode(texts, num_threads=1), token_bytes)


def align_window(a: list[int], b: list[int], sizes_a: list[int], sizes_b: list[int]) -> bytes:
    """All links between two runs of ids that cover the same bytes, as 64-bit numbers."""
    if len(a) == 1 or len(b) == 1:
        return array("q", [x << _SHIFT | y for x in a for y in b]).tobytes()
    links = []
    i = j = from_i = from_j = ahead = 0  # by how many bytes the first side is ahead
    while i < len(a) or ahead:
        if ahead <= 0:
            ahead += sizes_a[a[i]]
            i += 1
        else:
            ahead -= sizes_b[b[j]]
            j += 1
        if not ahead:
            links += [x << _SHIFT | y for x in a[from_i:i] for y in b[from_j:j]]
            from_i, from_j = i, j
    return array("q", links).tobytes()


def _written_groups(
    a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """All groups as bytes ``a1,a2|b1;a3|b2;``, and how many bytes there are up to each group's end.

    ``ends_a`` and ``ends_b`` say where groups end among the ids.
    """
    group_a = np.repeat(np.arange(len(ends_a)), np.diff(ends_a, prepend=0))
    group_b = np.repeat(np.arange(len(ends_b)), np.diff(ends_b, prepend=0))
    at_a = np.arange(len(a)) + np.concatenate([[0], ends_b])[group_a]
    at_b = np.arange(len(b)) + ends_a[group_b]
    ids, marks = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    ids[at_a], ids[at_b] = a, b
    marks[at_a[ends_a - 1]], marks[at_b[ends_b - 1]] = ord("|"), ord(";")
    digits = len(str(ids.max()))
    sizes = np.ones(len(ids), np.int64)
    for k in range(1, digits):
        sizes += ids >= 10**k
    # Each id right-aligned in a row of its own, its mark in the last column.
    rows = np.empty((len(ids), digits + 1), np.uint8)
    rest = ids
    for k in range(digits - 1, -1, -1):
        rest, digit = np.divmod(rest, 10)
        rows[:, k] = digit + ord("0")
    rows[:, digits] = marks
    written = rows[np.arange(digits + 1) >= (digits - sizes)[:, None]]
    return written, np.cumsum(sizes + 1)[at_b[ends_b - 1]]


def _flat(lists: Sequence[Sequence[int]]) -> np.ndarray:
    if lists and isinstance(lists[0], np.ndarray):
        return np.concatenate(lists).astype(np.int64)
    return np.fromiter(chain.from_iterable(lists), np.int64, sum(map(len, lists)))


def _window_hashes(ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ids of every window, given where windows end."""
    starts = np.concatenate([[0], ends[:-1]])
    place = np.arange(len(ids)) - np.repeat(starts, ends - starts)
    return np.add.reduceat(mixed(((ids << 24) + place).astype(np.uint64)), starts)


class _Side:
    """One of the two tokenizers, with the bytes of its tokens end to end."""

    def __init__(self, vocabulary: VocabularyFile):
        encoder = vocabulary.encoder()
        self.encode_texts = encoder.encode
        self.size_list = [len(t) for t in encoder.token_bytes]
        self.sizes = np.array(self.size_list)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(encoder.token_bytes), np.uint8)

    def encode(self, texts: list[str], whole: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts, how many each has, and which texts the ids give back byte for byte."""
        ids = self.encode_texts(texts)
        counts = np.array([len(own) for own in ids])
        flat = _flat(ids)
        sizes = self.sizes[flat]
        upto = np.concatenate([[0], np.cumsum(sizes)])
        text_ends = upto[np.cumsum(counts)]
        same = np.diff(text_ends, prepend=0) == [len(text) for text in whole]
        given = self.bytes[np.repeat(self.starts[flat] - upto[:-1], sizes) + np.arange(upto[-1])].tobytes()
        for k, (end, text) in enumerate(zip(text_ends.tolist(), whole, strict=True)):
            same[k] = same[k] and given[end - len(text) : end] == text
        return flat, counts, same


class _Aligner:
    """Aligns batches of texts in one task and remembers windows between them."""

    def __init__(self, first: VocabularyFile, second: VocabularyFile):
        self.first, self.second = _Side(first), _Side(second)
        self.known: dict[int, bytes] = {}

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, bytes]:
        """Ids by both tokenizers and their number in each text, and all bytes.

        A text that is empty or changed by a tokenizer has no ids.
        """
        given = [text or "" for text in texts]
        whole = [b" " + text.encode() for text in given]
        a, n_a, same_a = self.first.encode(given, whole)
        b, n_b, same_b = self.second.encode(given, whole)
        same = same_a & same_b & np.array([bool(text) for text in given])
        if not same.all():
            a, b = a[np.repeat(same, n_a)], b[np.repeat(same, n_b)]
            n_a, n_b = n_a * same, n_b * same
        return a, n_a, b, n_b, b"".join(text for text, kept in zip(whole, same, strict=True) if kept) + b" "

    def groups(self, a: np.ndarray, b: np.ndarray, data: bytes) -> tuple[np.ndarray, ...]:
        """Where groups end among both ids and in bytes, and which of them also end a window.

        Every text begins with a space, so a window never reaches into the next text.
        """
        ends_a, ends_b = np.cumsum(self.first.sizes[a]), np.cumsum(self.second.sizes[b])
        is_end = np.zeros(len(data), bool)
        is_end[ends_a] = True
        shared_b = np.flatnonzero(is_end[ends_b])
        is_end[:] = False
        is_end[ends_b] = True
        shared_a = np.flatnonzero(is_end[ends_a])
        at = ends_a[shared_a]
        cut = np.frombuffer(data, np.uint8)[at] == 0x20
        return shared_a + 1, shared_b + 1, at, cut

    def distinct(
        self, a: np.ndarray, b: np.ndarray, window_a: np.ndarray, window_b: np.ndarray
    ) -> tuple[list[bytes], np.ndarray]:
        """The links of all different windows, and which one each window has."""
        hashes = mixed(_window_hashes(a, window_a)) + _window_hashes(b, window_b)
        different, example, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED_WINDOWS:
            self.known.clear()
        keys = different.tolist()
        found = [self.known.get(key) for key in keys]
        starts_a, starts_b = np.concatenate([[0], window_a[:-1]]), np.concatenate([[0], window_b[:-1]])
        for k in [k for k, links in enumerate(found) if links is None]:
            at = example[k]
            own_a, own_b = a[starts_a[at] : window_a[at]].tolist(), b[starts_b[at] : window_b[at]].tolist()
            found[k] = self.known[keys[k]] = align_window(own_a, own_b, self.first.size_list, self.second.size_list)
        return found, which

    def align(self, texts: list[str | None]) -> dict[str, pa.Array]:
        a, n_a, b, n_b, data = self.encode(texts)
        n = len(texts)
        if not len(a):
            zeros, empty = np.zeros(n, np.int64), pa.array([[]] * n, pa.list_(pa.int64()))
            return {"n_a": zeros, "n_b": zeros, "n_groups": zeros, "n_links": zeros,
                    "groups_sha256": pa.array([""] * n), "pairs": empty, "times": empty}
        text_ends = np.concatenate([[0], np.cumsum(self.first.sizes[a])])[np.cumsum(n_a)]
        group_a, group_b, group_end, cut = self.groups(a, b, data)
        found, which = self.distinct(a, b, group_a[cut], group_b[cut])
        upto = np.searchsorted(group_end, text_ends, "right")
        written, size = _written_groups(a, b, group_a, group_b)
        written, sizes = written.tobytes(), np.concatenate([[0], size])[upto].tolist()
        digests = [
            hashlib.sha256(written[start : end - 1]).hexdigest() if end > start else ""
            for start, end in zip([0, *sizes[:-1]], sizes, strict=True)
        ]
        # Links of each text, equal ones together.
        n_found = np.array([len(links) // 8 for links in found])
        pairs, codes = np.unique(np.frombuffer(b"".join(found), np.int64), return_inverse=True)
        times = n_found[which]
        first = (np.cumsum(n_found) - n_found)[which]
        place = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
        owner = np.repeat(np.arange(n), np.diff(np.searchsorted(group_end[cut], text_ends, "right"), prepend=0))
        linked, counts = np.unique(np.repeat(owner, times) * len(pairs) + codes[place], return_counts=True)
        offsets = pa.array(np.searchsorted(linked, np.arange(n + 1) * len(pairs)).astype(np.int32))
        return {
            "n_a": n_a, "n_b": n_b, "n_groups": np.diff(upto, prepend=0),
            "n_links": np.bincount(owner, times, n).astype(np.int64),
            "groups_sha256": pa.array(digests),
            "pairs": pa.ListArray.from_arrays(offsets, pa.array(pairs[linked % len(pairs)])),
            "times": pa.ListArray.from_arrays(offsets, pa.array(counts)),
        }


def token_links(docs: DataFrame, first: VocabularyFile, second: VocabularyFile) -> DataFrame:
    """Every row's token counts, groups, and linked id pairs with their number of occurrences.

    ``pairs`` holds numbers ``first id * 2**32 + second id``. ``groups_sha256`` is a digest of the
    groups written as ``a1,a2|b1;a3|b2``. Null and empty texts, and texts that a tokenizer does not
    give back byte for byte, have no tokens: counts are 0, the digest and the lists are empty.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _Aligner(first, second)
        for batch in pieces(batches, "text", 1_000_000):
            columns = aligner.align(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **columns})

    return docs.select("doc_id", "text").mapInArrow(
        align,
        f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
        "pairs array<long>, times array<long>",
    )


def pair_counts(links: DataFrame) -> DataFrame:
    """For every linked pair, in how many rows it occurs (``held``), and whether no other partner of
    its first id occurs in more (``best``)."""
    held = links.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("held"))
    counts = stored(held.withColumn("first", F.shiftright("pair", _SHIFT)), "linked-pairs")
    most = counts.groupBy("first").agg(F.max("held").alias("most"))
    return counts.join(most, "first").select("pair", "held", (F.col("held") == F.col("most")).alias("best"))


def align_tokens(docs: DataFrame, first: VocabularyFile, second: VocabularyFile) -> DataFrame:
    """How well each text's token links agree with the corpus, one row for every row of ``docs``.

    Besides the counts of ``token_links``: ``n_best``, the links whose pair is held by at least as many
    texts as any other pair with the same first id, and ``count_sum``, the number of texts holding the
    pair, summed over links. Repeated rows count as texts of their own; null ids are kept; other
    columns are ignored.
    """
    links = stored(token_links(docs, first, second).withColumn("row", F.monotonically_increasing_id()), "token-links")
    each = links.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    each = each.select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    rated = join_small(each, stored(pair_counts(links), "pair-counts"), ["pair"])
    sums = rated.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("held")).alias("count_sum"),
    )
    return links.drop("pairs", "times").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
        "groups_sha256",
    )
