"""Extracting the main text of web pages with boosted trees over page elements.

Pages carry no labels, so the trees learn from layouts that are made here: texts of a bounded
sample of the pages are laid out anew with menus, notices, adverts, sidebars, forms and comments
around and inside an article, under many of the names that sites use, and sometimes without any.
"""

from __future__ import annotations

import html
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm import boosting
from tidelog.llm.html_nodes import CONTENT_MARK, Page, decode
from tidelog.llm.words import pieces

SAMPLE_PAGES = 300
LAYOUTS = 900

ARTICLES = ("article", "article", "article", "main", "div.content", "div.post-body", "div.entry-content", "div#story", "section.article-text", "div", "td")
BOXES = {
    "menu": ("nav", "nav", "div.menu", "ul#navigation", "div.nav-bar", "div.breadcrumbs", "div"),
    "header": ("header", "div.header", "div#masthead", "div.top-bar"),
    "footer": ("footer", "footer", "div.footer", "div#copyright", "div.legal"),
    "sidebar": ("aside", "div.sidebar", "div.widget", "section.related", "div.recommended"),
    "advert": ("div.ad", "div.ad", "div.ads", "div.advert", "div.banner", "aside.promo", "div.sponsored"),
    "notice": ("div.cookie-notice", "div.consent", "div.alert", "div.newsletter", "div#popup", "section.notice"),
    "comments": ("section.comments", "div#comments", "div.replies", "ol.comment-list", "div.discussion"),
    "form": ("form", "form.search", "form#login", "div.subscribe-form"),
    "share": ("div.share", "ul.social", "div.tags"),
}


def _element(name: str, inside: str) -> str:
    tag, dot, named = name.replace("#", ".#").partition(".")
    kind = f' id="{named[1:]}"' if named.startswith("#") else f' class="{named}"' if dot else ""
    return f"<{tag}{kind}>{inside}</{tag}>"


def layout(texts: list[str], seed: int) -> str:
    """A page made from ``texts`` for training; its main text is marked."""
    rng = np.random.default_rng(seed)

    def pick(options: tuple[str, ...]) -> str:
        return options[rng.integers(len(options))]

    def text(most: int = 10_000) -> str:
        return html.escape(texts[rng.integers(len(texts))][:most])

    def words(most: int) -> str:
        return " ".join(text(200).split()[: rng.integers(1, most + 1)]) or "-"

    def links(most: int) -> str:
        return "".join(f'<li><a href="/">{words(3)}</a></li>' for _ in range(rng.integers(2, most)))

    def box(kind: str) -> str:
        inside = {
            "menu": lambda: f"<ul>{links(9)}</ul>",
            "header": lambda: f"<a href='/'>{words(3)}</a>" + (f"<ul>{links(6)}</ul>" if rng.random() < 0.5 else f"<p>{words(9)}</p>"),
            "footer": lambda: f"&copy; {words(14)}" + (f"<ul>{links(5)}</ul>" if rng.random() < 0.3 else ""),
            "sidebar": lambda: f"<h3>{words(4)}</h3>" + (f"<ul>{links(8)}</ul>" if rng.random() < 0.6 else f"<p>{text(250)}</p>"),
            "advert": lambda: words(16) if rng.random() < 0.7 else f"<p>{text(200)}</p>",
            "notice": lambda: f"<p>{words(25)}</p><a href='/'>{words(2)}</a>",
            "comments": lambda: f"<h3>{words(2)}</h3>" + "".join(
                f"<div class='comment'><b>{words(2)}</b><p>{text(500)}</p></div>" for _ in range(rng.integers(1, 6))),
            "form": lambda: f"<label>{words(3)}</label><input name='q'><p>{words(6)}</p>",
            "share": lambda: links(5),
        }[kind]()
        return _element(pick(BOXES[kind]), inside)

    def passage() -> str:
        body = CONTENT_MARK + (text() if rng.random() < 0.8 and not brief else words(9))
        kind = rng.random()
        if kind < 0.75:
            return f"<p>{body}</p>" if rng.random() < 0.8 else f"<p><b>{body}<br>"
        if kind < 0.85:
            return "<ul>" + "".join(f"<li>{CONTENT_MARK}{text(150)}</li>" for _ in range(3)) + "</ul>"
        return f"<h2>{CONTENT_MARK}{words(8)}</h2>" if kind < 0.93 else f"<blockquote>{body}</blockquote>"

    brief = rng.random() < 0.25
    title = f"<h1>{CONTENT_MARK}{words(12)}</h1>"
    parts = [f"<header>{title}</header>" if rng.random() < 0.1 else title]
    for _ in range(rng.integers(0, 3) if brief else rng.integers(1, 14)):
        parts.append(passage())
        if rng.random() < 0.06:
            parts.append(box(pick(("advert", "share", "sidebar", "notice"))))
    around = [box(k) for k in ("notice", "header", "menu", "advert", "form") if rng.random() < 0.5]
    after = [box(k) for k in ("share", "comments", "sidebar", "advert", "form", "footer") if rng.random() < 0.45]
    page = "".join([*around, _element(pick(ARTICLES), "".join(parts)), *after])
    return f"<html><body>{_element(pick(('div', 'div#page', 'div.wrapper')), page) if rng.random() < 0.4 else page}</body></html>"


def learn(pages: list[str], layouts: int = LAYOUTS) -> boosting.Trees:
    """Fit the trees on layouts made from the texts of ``pages``."""
    parsed = [Page(page) for page in pages]
    lines = {line for page in parsed for line in page.blocks(np.ones(len(page.tags), bool)).split("\n")}
    texts = sorted(lines - {""}) or ["text"]
    rows, labels = [], []
    for seed in range(layouts):
        page = Page(layout(texts, seed))
        holds = np.zeros(len(page.tags), bool)
        for element, text in page.texts:
            if element >= 0 and CONTENT_MARK in text:
                holds[element] = True
        for k in range(len(holds) - 1, 0, -1):
            holds[page.parents[k]] |= holds[k]
        page.texts = [(element, text.replace(CONTENT_MARK, "")) for element, text in page.texts]
        rows.append(page.features())
        labels.append(holds)
    return boosting.fit(np.concatenate(rows), np.concatenate(labels).astype(float))


def main_texts(trees: boosting.Trees) -> Callable:
    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "html", 1_000_000):
            pages = [Page(page) for page in batch.column("html").to_pylist()]
            odds = trees.log_odds(np.concatenate([page.features() for page in pages]))
            chances = 1 / (1 + np.exp(-np.clip(odds, -12, 12)))
            parts = np.split(chances, np.cumsum([len(page.tags) for page in pages])[:-1])
            texts = [page.blocks(decode(page.parents, part)) for page, part in zip(pages, parts, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"]
            )

    return extract


def extract_text(pages: DataFrame, sample: int = SAMPLE_PAGES) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page.

    Blocks follow each other in page order, a line each. ``sample`` bounds how many pages lend
    their texts to the training layouts; they are taken by hash, a repeated page once. A null or
    empty page has an empty text. Repeated rows are extracted alike; an empty table gives no rows.
    """
    # The largest hash of the sample comes first: a sorted limit over whole pages would send
    # that many pages of every task to the driver.
    hashed = pages.where("html is not null").select("page_id", "html", F.xxhash64("page_id").alias("hash"))
    last = hashed.select("hash").orderBy("hash").limit(sample).agg(F.max("hash")).first()[0]
    chosen = hashed.where(F.col("hash") <= F.lit(last)).groupBy("hash", "page_id").agg(F.min("html").alias("html"))
    trees = learn([row["html"] for row in sorted(chosen.collect(), key=lambda row: row["hash"])])
    return pages.select("page_id", "url", "html").mapInArrow(main_texts(trees), "page_id long, url string, text string")
