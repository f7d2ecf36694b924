"""Finding secrets in texts: all rules in one pass over the bytes.

The rules' patterns form one automaton (see ``automaton``), which marks where a rule's pattern
begins. Only there is the length of the match measured. Matches of a rule do not overlap; the
leftmost comes first and is as long as possible.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidelog.llm.automaton import END, Automaton, compile_patterns, pattern_starts
from tidelog.llm.words import pieces


@dataclass(frozen=True)
class Rule:
    """A kind of secret. A match counts if its last group (or all of it) has ``least`` characters;
    shorter ones still use up their text."""

    kind: str
    pattern: str
    least: int = 1
    any_case: bool = False


GENERAL_RULES = (
    Rule(
        "assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least=6, any_case=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Forms that services publish for their own keys.
SERVICE_RULES = (
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]+", least=40),
    Rule("google", r"AIza[A-Za-z0-9_-]+", least=39),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", least=24),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]+", least=32),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("url_password", r"[a-z]+://[A-Za-z0-9._%+-]+:[!-.0-?A-~]+@"),
)
RULES = GENERAL_RULES + SERVICE_RULES


def _matches(rules: Sequence[Rule], automaton: Automaton) -> Callable[[bytes], list[tuple[int, int, int]]]:
    """A function that finds (start, rule, end) in bytes, sorted; texts are separated by ``END``."""
    exact = [re.compile(rule.pattern.encode(), re.IGNORECASE if rule.any_case else 0) for rule in rules]

    def find(data: bytes) -> list[tuple[int, int, int]]:
        found = []
        starts, begun = pattern_starts(automaton, data)
        for k, rule in enumerate(rules):
            own = starts[(begun >> k) & 1 == 1]
            at = 0
            while at < len(own):
                match = exact[k].match(data, int(own[at]))
                if len(match[exact[k].groups]) >= rule.least:
                    found.append((match.start(), k, match.end()))
                at = int(np.searchsorted(own, match.end()))
        return sorted(found)

    return find


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end) for every row; ``spans`` is empty where nothing is found.

    Starts and ends count characters, ends excluded; spans are sorted by start, then in the order of
    ``rules``. Null and empty texts hold nothing. Rows with null or repeated ids are searched like
    others and give one result each; other columns are ignored.
    """
    find = _matches(rules, compile_patterns([(rule.pattern, rule.any_case) for rule in rules]))
    kinds = [rule.kind for rule in rules]
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 4_000_000):
            texts = [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]
            data = bytes([END]).join([*texts, b""])
            ends = np.cumsum([len(text) + 1 for text in texts])
            spans: list[list[dict]] = [[] for _ in texts]
            found = find(data)
            owners = np.searchsorted(ends, [start for start, _, _ in found], "right").tolist()
            characters, counted = np.empty(0, np.int64), -1
            for (start, k, end), owner in zip(found, owners, strict=True):
                first = int(ends[owner]) - len(texts[owner]) - 1
                if owner != counted:
                    own = np.frombuffer(texts[owner], np.uint8)
                    characters, counted = np.concatenate([[0], np.cumsum((own & 0xC0) != 0x80)]), owner
                spans[owner].append(
                    {"kind": kinds[k], "start": int(characters[start - first]), "end": int(characters[end - first])}
                )
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(spans, pa.list_(span))], names=["doc_id", "spans"]
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {id_type}, spans array<struct<kind:string,start:bigint,end:bigint>>"
    )
