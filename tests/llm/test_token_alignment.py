"""Token links against a plain statement of groups between shared token ends."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from tidelog.llm.alignment import VocabularyFile, align_tokens

TEXTS = [
    None, "", " ", "a", "The  quick brown fox\njumps over the lazy dog.", "the dog and the fox", "the dog and the fox",
    "Donaudampfschifffahrt über Größe", "\U0001f600 emoji \x00 and ▁ mark", "x\x00y <|endoftext|> </s>\t ", "中文 字 text",
    "word " * 3000, "supercalifragilistic" * 200,
]


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    return [VocabularyFile.read(f"{folder}/{name}") for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]


def grouped(text, encoders):
    """The groups of one text: ids of both sides between neighbouring shared ends."""
    ids = [encoder.encode([text or ""])[0] for encoder in encoders]
    sides = [[encoder.token_bytes[i] for i in own] for encoder, own in zip(encoders, ids, strict=True)]
    if not text or any(b"".join(side) != b" " + text.encode() for side in sides):
        return [], 0, 0
    ends = [np.cumsum([len(t) for t in side]).tolist() for side in sides]
    groups, before = [], 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        groups.append([[i for i, e in zip(own, at, strict=True) if before < e <= end] for own, at in zip(ids, ends, strict=True)])
        before = end
    return groups, len(ids[0]), len(ids[1])


def test_links_and_corpus_counts(documents, vocabularies):
    encoders = [v.encoder() for v in vocabularies]
    plain = [grouped(text, encoders) for text in TEXTS]
    links = [[(a, b) for own_a, own_b in groups for a in own_a for b in own_b] for groups, _, _ in plain]
    held = Counter(pair for own in links for pair in set(own))
    most = {}
    for (a, _), n in held.items():
        most[a] = max(most.get(a, 0), n)
    got = {row.doc_id: row for row in align_tokens(documents(TEXTS), *vocabularies).collect()}
    assert len(got) == len(TEXTS)
    for k, ((groups, n_a, n_b), own) in enumerate(zip(plain, links, strict=True)):
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        row = got[k]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (n_a, n_b, len(groups), len(own))
        assert row.groups_sha256 == (hashlib.sha256(text.encode()).hexdigest() if text else "")
        assert row.count_sum == sum(held[pair] for pair in own)
        assert row.n_best == sum(held[pair] == most[pair[0]] for pair in own)


def test_no_tokens_at_all(spark, documents, vocabularies):
    assert align_tokens(documents(["x"]).limit(0), *vocabularies).collect() == []
    rows = align_tokens(spark.createDataFrame([(None, None, 1), (None, "", 2)], "doc_id long, text string, pairs int"), *vocabularies)
    assert [tuple(row) for row in rows.collect()] == [(None, 0, 0, 0, 0, 0, 0, "")] * 2


def test_unknown_vocabulary_kind():
    with pytest.raises(ValueError):
        VocabularyFile.read("vocabulary.txt")
