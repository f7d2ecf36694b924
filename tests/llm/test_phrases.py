"""Phrase mining against counting every run of words of every text."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from tidelog.llm.phrases import _count_hashes, mine_phrases


def expected(rows, top, least):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, count in counts.items():
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inner = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if j - i < len(p) and a >= often[p[i:j]]}
        scored = []
        for p, a in often.items():
            if p not in inner:
                score, k = min((1000 * a * totals[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def test_equals_plain_counting(spark):
    rng = random.Random(9)
    vocabulary = ["new", "york", "city", "the", "of", "Ünal", "x", "x", "#1", "prime", "minister"]

    def text(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", " ", "  ", "\t", ", ", "\n", " "]) for _ in range(n))

    rows = [(rng.choice(["en", "de", None, "und"]), text(rng.randint(0, 60))) for _ in range(150)]
    rows += [rows[0]] * 30 + [("en", None), (None, ""), ("en", "same " * 3000), ("", "New York. NEW YORK new york")]
    docs = spark.createDataFrame([(*row, 1, 2) for row in rows], "lang string, text string, n int, words int").repartition(7)
    for top, least in ((2000, 3), (5, 8)):
        got = sorted(tuple(row) for row in mine_phrases(docs, top, least).collect())
        assert got == expected(rows, top, least)


def test_no_phrases(spark):
    schema = "lang string, text string"
    assert mine_phrases(spark.createDataFrame([], schema)).collect() == []
    assert mine_phrases(spark.createDataFrame([("en", None), (None, "too rare")], schema)).collect() == []


def test_counts_of_rare_runs_take_little_room():
    rng = random.Random(3)
    chunks = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(41)) for _ in range(5000)]
    rows = {"lang": ["en"] * 5000, "chunk": chunks, "own": [40] * 5000, "n": [1] * 5000}
    sent = list(_count_hashes(range(2, 3), None, {})([pa.RecordBatch.from_pydict(rows)]))
    assert 0 < sum(batch.nbytes for batch in sent) < 5 * 40 * 5000
