"""Text operators against plain statements of what they compute, on small made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidelog.llm import classifier, decontamination, extraction, language, mixing
from tidelog.llm import near_copies, passages, pitman_yor, rules, sharding
from tidelog.llm.components import components
from tidelog.llm.html_nodes import Page

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t", "x", "É ß \U0001f600", "same same same same same same same same same same same same"]


def sentence(rng, n):
    return " ".join(rng.choice("alder birch cedar dogwood elm fir ginkgo hazel ivy juniper".split()) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    plain = [sentence(rng, rng.randint(12, 90)) for _ in range(60)]
    near = plain[0].split()
    near[5] = "changed"
    return [*ODD, *plain, plain[0], " ".join([*near, "end"]), plain[1] + "\n" + plain[2], sentence(rng, 9000)]


def test_quality_measures(documents, texts):
    texts = [*texts, "a b c d e a b c d e f\na b\na b\n\n#$ <x>"]
    got = {r.doc_id: r for r in rules.judge_quality(documents(texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        text = text or ""
        words = WORD.findall(text)
        runs = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = Counter(runs)
        covered = {k + j for k, run in enumerate(runs) if often[run] > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (row.base_failed and row.kept)


def test_shards_are_even_and_places_have_no_gaps(documents, texts):
    rows = sharding.place_records(documents(texts * 8), shards=4).collect()
    assert len(rows) == len(texts) * 8
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r["size"]
    assert max(sizes.values()) - min(sizes.values()) <= 0.02 * sum(sizes.values())
    for shard in range(4):
        places = sorted(r.place for r in rows if r.shard == shard)
        assert places == list(range(len(places)))


def test_rebalancing_moves_few_slots():
    first = sharding.SlotMap.even(4, 400).rebalanced([10] * 400)
    grown = [30 if slot == 0 else 10 for slot in range(400)]
    after = first.rebalanced(grown)
    assert after.version == first.version + 1
    assert sum(a != b for a, b in zip(first.owners, after.owners, strict=True)) <= 4


def test_mix_reaches_targets(documents):
    rng = random.Random(5)
    texts = [None, "", *[sentence(rng, rng.randint(50, 900)) for _ in range(200)]]
    sources = [None if i % 9 == 0 else "big" if i % 2 else f"s{i % 5}" for i in range(len(texts))]
    docs = documents(texts, sources)
    rows = mixing.mix_plan(docs).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    taken, target = Counter(), {}
    for r in rows:
        assert r["size"] == len(WORD.findall(texts[r.doc_id] or "")) and 0 <= r.taken <= 2 * r["size"]
        taken[sources[r.doc_id]] += r.taken
        target[sources[r.doc_id]] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    for source, words in target.items():
        assert taken[source] == pytest.approx(words, rel=0.03)
    mixed = mixing.mix_documents(docs).collect()
    assert sum(len(WORD.findall(r.text)) for r in mixed) == sum(taken.values())
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix_plan(docs).collect()))


def test_near_copies_match_brute_force(documents, texts):
    sets = {}
    for i, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        if words:
            sets[i] = frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4)))
    first = {i: min(j for j in sets if sets[j] == sets[i]) for i in sets}
    linked = {
        (a, b) for a in set(first.values()) for b in set(first.values())
        if a != b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    }
    got = {r.doc_id: r for r in near_copies.join_similar(documents(texts)).collect()}
    assert sorted(got) == list(range(len(texts)))
    for i, row in got.items():
        own = first.get(i, i)
        assert row.n_links == sum(a == own for a, _ in linked)
        assert row.class_id == min([own, *[b for a, b in linked if a == own]])


def test_components_of_a_long_chain(spark):
    links = spark.range(60).select(F.col("id").alias("high"), (F.col("id") + 1).alias("low"))
    assert {r.component for r in components(links).collect()} == {0}


def test_repeated_paragraph_is_removed_once(documents):
    rng = random.Random(8)
    shared = sentence(rng, 60)
    texts = [sentence(rng, 30) + "\n" + shared, None, shared, sentence(rng, 50), sentence(rng, 25) + "\n" + shared + " more"]
    docs = documents(texts)
    found = {(r.doc_id, r.paragraph): r.removed for r in passages.repeated_paragraphs(docs).collect()}
    assert found == {(0, 1): False, (2, 0): True, (4, 1): True}
    left = {r.doc_id: r.text for r in passages.without_repeats(docs).collect()}
    assert left == {0: texts[0], 1: None, 2: "", 3: texts[3], 4: texts[4].split("\n")[0]}


def test_repeated_passages_do_not_depend_on_lines(documents):
    rng = random.Random(18)
    shared, short = sentence(rng, 50).split(), sentence(rng, 50).split()
    before, after, other = sentence(rng, 90), sentence(rng, 120), sentence(rng, 200)
    texts = [
        f"{before} {' '.join(shared)} {sentence(rng, 80)}", f"{other} {' '.join(shared)} {after}",
        "\n".join(" ".join(short[k : k + 10]) for k in range(0, 50, 10)),
        "\n".join([before[::-1], *[" ".join(short[k : k + 7]) for k in range(0, 50, 7)], after[::-1]]), None, "same " * 100,
    ]
    docs = documents(texts)
    found = {(r.doc_id, r.first_word, r.n_words, r.keeper_doc, r.keeper_word) for r in passages.repeated_passages(docs).where("removed").collect()}
    assert found == {(1, 200, 50, 0, 90), (3, 90, 50, 2, 0), (5, 20, 80, 5, 0)}
    left = {r.doc_id: r.text for r in passages.without_repeats(docs).collect()}
    assert left == {
        0: texts[0], 1: f"{other} {after}", 2: texts[2], 3: f"{before[::-1]}\n{after[::-1]}", 4: None, 5: "same " * 20,
    }


def test_edited_passages_inside_long_lines_are_found(documents):
    rng = random.Random(28)
    texts, at = [], []
    for k in range(100):
        passage = sentence(rng, 50 + k % 30).split()
        changed = list(passage)
        changed[rng.randrange(len(passage))] = "edited"
        for words in (passage, changed):
            before = sentence(rng, rng.randint(20, 90))
            at.append((len(before.split()), len(words)))
            texts.append(f"{before} {' '.join(words)} {sentence(rng, 40)}")
    docs = documents(texts)
    found = {}
    for row in passages.repeated_passages(docs).where("removed AND first_word IS NOT NULL").collect():
        start, length = at[row.doc_id]
        assert row.keeper_doc == row.doc_id - 1 and start <= row.first_word and row.first_word + row.n_words <= start + length
        found[row.doc_id] = found.get(row.doc_id, 0) + row.n_words
    assert sorted(found) == list(range(1, 200, 2))
    assert sum(found.values()) >= 0.75 * sum(length for _, length in at[1::2])


def test_edited_test_items_are_found(spark, documents):
    rng = random.Random(9)
    item = sentence(rng, 40).split()
    edited = [w for k, w in enumerate(item) if k not in (7, 21)]
    edited[12] = "other"
    texts = [None, "", sentence(rng, 300), sentence(rng, 40) + " " + " ".join(edited).upper() + " " + sentence(rng, 40)]
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "x")], "item_id long, text string")
    (row,) = decontamination.find_leaks(documents(texts), items).collect()
    assert (row.doc_id, row.item_id, row.first_word, row.end_word) == (3, 1, 40, 78)
    assert 0.8 < row.score < 1


def test_long_parts_of_test_items_are_found(spark, documents):
    rng = random.Random(19)
    item = sentence(rng, 300).split()
    texts = [" ".join([sentence(rng, 200), *item[a:b], sentence(rng, 200)]) for a, b in ((0, 0), (150, 290), (20, 60))]
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: (r.first_word, r.end_word) for r in decontamination.find_leaks(documents(texts), items).collect()}
    assert found == {1: (200, 340), 2: (200, 240)}


def test_language_and_quality_of_held_out_texts(spark, documents):
    rng = random.Random(4)
    kinds = {"aa": "kala mata rana", "bb": "struth blenk frosch"}
    rows = [(i, " ".join(rng.choices(kinds[k].split(), k=30)), k) for i, k in enumerate(["aa", "bb"] * 30)]
    docs = spark.createDataFrame([*rows, (60, None, "aa"), (61, "12 !", None)], "doc_id long, text string, lang string")
    named = {r.doc_id: r.lang_pred for r in language.name_languages(docs, F.col("doc_id") < 30).collect()}
    assert named == {i: k for i, _, k in rows} | {60: "und", 61: "und"}
    texts = [sentence(rng, 40) if i % 2 else "$$$ &&& " * rng.randint(9, 30) for i in range(60)] + ODD
    labels = spark.createDataFrame([(i, i % 2, None) for i in range(60)], "doc_id long, quality int, toxic int")
    scored = {r.doc_id: r for r in classifier.score_quality(documents(texts), labels, F.col("doc_id") < 30).collect()}
    assert len(scored) == len(texts) and all(0 <= r.score <= 1 for r in scored.values())
    assert all(scored[i].predicted == i % 2 for i in range(60))


def test_language_model_beats_word_frequencies(documents):
    rng = random.Random(6)
    follow = {w: rng.sample(range(50), 3) for w in range(50)}

    def chain():
        at, out = rng.randrange(50), []
        for _ in range(80):
            at = rng.choice(follow[at])
            out.append(f"W{at}")
        return " ".join(out)

    texts = [*[chain() for _ in range(150)], *ODD]
    rows = {r.doc_id: r for r in pitman_yor.score_texts(documents(texts), F.col("doc_id") % 5 != 1).collect()}
    assert len(rows) == len(texts)
    tokens = {i: [*(t or "").encode().lower().split(), b""] for i, t in enumerate(texts)}
    counts = Counter(w for i, own in tokens.items() if i % 5 != 1 for w in own)
    total, distinct = sum(counts.values()), len(counts)
    for i, own in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own)
        assert rows[i].base_score == pytest.approx(base) and rows[i].train_tokens == total
        assert (rows[i].n_tokens, rows[i].n_known) == (len(own), sum(counts[w] > 0 for w in own))
        assert i >= 150 or rows[i].score > rows[i].base_score + 10


def test_main_text_of_pages(spark):
    # Made-up pages; scripts and odd markup are part of what is tested.
    article = "<h1>On trees</h1><p>Trees &amp; shrubs  grow\nslowly, in most places.<p>They need <b>light</b>, water, and time to grow well.</p>"
    menu = "<nav><ul><li><a href='/'>Home</a></li><li><a href='/b'>News</a></li></ul></nav>"
    comments = "<section class='comments'><div class='comment'><b>Ann</b><p>I liked this very much, thank you.</p></div></section>"
    html = f"<html><head><title>t</title></head><body>{menu}<script>var a='</p>';</script><article>{article}</article>{comments}<footer>&copy; site</footer></body></html>"
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "v", "")], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extraction.extract_text(pages).collect()}
    assert got == {
        1: "On trees\nTrees & shrubs grow slowly, in most places.\nThey need light, water, and time to grow well.", 2: "", 3: "",
    }


@pytest.mark.parametrize("start", [
    "<head><title>t</title><body>", "<head><meta charset='utf-8'><title>t</title><style>p {}</style>", "<title>t</title>",
    "<head><title>t</title></head><body><svg/><iframe src='x'/>", "<head><script>1</script></head><svg><style/></svg>",
])
def test_text_after_unseen_elements_is_kept(start):
    # Made-up pages that leave out end tags.
    page = Page(f"<html>{start}<p>All of <b>this</b> is read.</p>")
    assert page.blocks(np.ones(len(page.tags), bool)) == "All of this is read."


def test_empty_tables(spark, documents):
    none = documents(["x"]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (
        rules.judge_quality(none), sharding.place_records(none), mixing.mix_plan(none), near_copies.join_similar(none),
        passages.repeated_paragraphs(none), decontamination.find_leaks(none, items),
        language.name_languages(none, F.lit(True)), classifier.score_quality(none, labels, F.lit(True)),
        pitman_yor.score_texts(none, F.lit(True)),
    ):
        assert result.count() == 0
