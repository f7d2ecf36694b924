"""Words of many texts at once, as arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A fixed random number for every byte value, and an odd multiplier with its inverse.
_BYTES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 2**64)
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
# For comparing wording only: all ASCII characters but letters and digits separate words.
_MARK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
_POWERS: dict[int, np.ndarray] = {}


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; different numbers stay different."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; many times faster than hashing when most differ."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def _powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)``, modulo 2**64; kept, since every batch needs them."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        size = 1 << max(16, (n - 1).bit_length())
        have = np.full(size, base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        _POWERS[base] = have
    return have[:n]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every span of bytes; equal spans have equal hashes wherever they are."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * _powers(_STEP, len(data)), out=sums[1:])
    back = _powers(_BACK, len(data) + 1)
    return mixed((sums[ends] - sums[starts]) * back[starts])


def text_words(texts: list[str | None], lower: bool = True, marks: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and how many words each text has.

    Words are separated by ASCII blanks; with ``lower``, A to Z count as a to z; without
    ``marks``, ASCII punctuation counts as blanks. A null text has no words.
    """
    encoded = [t.encode("utf-8", "surrogatepass") if t else b"" for t in texts]
    data = np.frombuffer(b"\n".join(encoded) + b"\n", np.uint8)
    starts, ends = word_spans(data, _BLANK if marks else _MARK)
    bounds = np.cumsum([len(t) + 1 for t in encoded])
    counts = np.diff(np.searchsorted(starts, bounds), prepend=0)
    return hash_spans(_LOWER[data] if lower else data, starts, ends), counts


def word_spans(data: np.ndarray, blank: np.ndarray = _BLANK) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and end in bytes that end with a blank."""
    inside = np.zeros(len(data) + 1, bool)
    inside[1:] = ~blank[data]
    turns = np.flatnonzero(inside[1:] != inside[:-1])
    return turns[::2], turns[1::2]


def windows(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` words; empty where there are fewer."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = mixed(total + words[k : k + n] + np.uint64(k + 1))
    return total


def pieces(batches: Iterable[pa.RecordBatch], text: str, most_bytes: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most_bytes`` of text, for even use of memory."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(ends):
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
            yield batch.slice(at, to - at)
            at = to
