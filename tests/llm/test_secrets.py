"""The combined automaton against the regular expressions it was built from.

All secrets here are made up for the tests.
"""

from __future__ import annotations

import random
import re

import pytest

from tidelog.llm.automaton import END, compile_patterns, pattern_starts
from tidelog.llm.secrets import RULES, Rule, find_secrets

PARTS = [
    "token", "SECRET", "=", ":", " ", '"', "'", "abc123", "deadbeef00112233445566778899", "AKIA", "ABCDEFGH0123456789",
    "ghp_" + "a1B2" * 9, "é", "\U0001f600", "\n", "Api_Key", "x" * 50, "-", "eyJ", ".", "http://", "user:pw@",
    "-----BEGIN RSA PRIVATE KEY-----", "   " * 900, "0" * 5000,
]


def expected(text, rules):
    found = []
    for k, rule in enumerate(rules):
        # Letters beyond ASCII never count as another case of a letter.
        for m in re.finditer(rule.pattern, text or "", (re.IGNORECASE if rule.any_case else 0) | re.ASCII):
            if len(m[m.re.groups]) >= rule.least:
                found.append((m.start(), k, m.end()))
    return [(rules[k].kind, start, end) for start, k, end in sorted(found)]


def test_spans_equal_those_of_each_rule_alone(documents):
    rng = random.Random(5)
    texts = [None, "", "\n"] + ["".join(rng.choice(PARTS) for _ in range(rng.randint(1, 30))) for _ in range(300)]
    rows = documents(texts + texts[:40]).collect()
    got = find_secrets(documents(texts + texts[:40])).collect()
    assert len(got) == len(rows)
    for row in got:
        text = (texts + texts[:40])[row.doc_id]
        assert [tuple(s) for s in row.spans] == expected(text, RULES)


def test_empty_table_and_null_ids(spark):
    schema = "doc_id long, text string, spans string"
    assert find_secrets(spark.createDataFrame([], schema)).collect() == []
    got = find_secrets(spark.createDataFrame([(None, "token=abcdefg", "x"), (None, None, None)], schema)).collect()
    assert sorted((row.doc_id, len(row.spans)) for row in got) == [(None, 0), (None, 1)]


def test_own_rules(documents):
    rules = [Rule("order", r"[A-C]{2}-\d{3,4}"), Rule("ip", r"\d{1,3}(\.\d{1,3}){3}")]
    text = "AB-12 AB-1234 ÄCC-99999 10.0.0.1 1.2.3"
    [row] = find_secrets(documents([text]), rules).collect()
    assert [(s.kind, text[s.start : s.end]) for s in row.spans] == [("order", "AB-1234"), ("order", "CC-9999"), ("ip", "10.0.0.1")]


@pytest.mark.parametrize("pattern", ["a(?=b)", "^a", "(a", "a)", "é", r"\bx"])
def test_unsupported_patterns_are_refused(pattern):
    with pytest.raises(ValueError):
        compile_patterns([(pattern, False)])


def test_starts_do_not_depend_on_how_bytes_are_cut():
    automaton = compile_patterns([("ab*c", False), ("b{3}", True)])
    data = b"a" + b"b" * 7000 + b"c" + bytes([END]) + b"BBB"
    places, begun = pattern_starts(automaton, data)
    assert dict(zip(places.tolist(), begun.tolist(), strict=True)) == {
        0: 1, **{k: 2 for k in range(1, 6999)}, len(data) - 3: 2,
    }
