"""Quality rules combined by weak supervision.

Each rule votes that a document is good, votes that it is bad, or abstains. How far a vote of
each rule can be trusted is not set by hand: expectation-maximisation estimates, from all
documents' votes together, how often every rule casts each vote on good and on bad documents,
and with it the probability that a document is good.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.llm import measures
from tidelog.llm.storage import stored

GOOD, ABSTAIN, BAD = 1, 0, -1
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """Votes bad where ``measure`` exceeds ``bad_above``, good where it is at most ``good_to``."""

    name: str
    measure: str
    good_to: float
    bad_above: float

    def vote(self) -> Column:
        value = F.expr(self.measure)
        return (
            F.when(value > self.bad_above, BAD)
            .when(value <= self.good_to, GOOD)
            .otherwise(ABSTAIN)
            .cast("int")
        )


# Measures are shares of words or letters, so one threshold serves texts of any length.
RULES = (
    Rule("few_symbols", "n_symbols / greatest(n_words, 1)", 0.05, 0.25),
    Rule("few_repeated_windows", "n_repeat_words / greatest(n_words, 1)", 0.05, 0.2),
    Rule("few_repeated_lines", "n_dup_lines / greatest(n_lines, 1)", 0.1, 0.3),
    Rule("few_capitals", "n_capitals / greatest(word_chars, 1)", 0.15, 0.4),
    Rule("few_exclamations", "n_exclamations / greatest(n_words, 1)", 0.05, 0.25),
    Rule("mostly_letters", "n_marks / greatest(word_chars, 1)", 0.07, 0.1),
    Rule("usual_word_length", "abs(word_chars / greatest(n_words, 1) - 7)", 4, 9),
    Rule("varied_words", "1 - n_distinct / greatest(n_words, 1)", 0.7, 0.9),
)

# Assumed before any document is seen: votes cast on good and on bad documents (good, abstain,
# bad), counted as so many documents. A bad document mostly fails one or two rules, a good one
# hardly any. This tells the two classes apart and keeps every estimate above zero; larger
# corpora outweigh it.
PRIOR_DOCUMENTS = 20.0
PRIOR_GOOD = 0.8
PRIOR_VOTES = {True: (0.96, 0.035, 0.005), False: (0.78, 0.07, 0.15)}


@dataclass(frozen=True)
class VoteModel:
    """Log odds of good for every vote of every rule, and those before any vote."""

    start: float
    weights: tuple[tuple[float, float, float], ...]

    def log_odds(self, votes: tuple[int, ...]) -> float:
        return self.start + sum(w[1 - v] for w, v in zip(self.weights, votes, strict=True))

    def probability(self, columns: list[str]) -> Column:
        """The posterior probability of good as an expression over the vote columns."""
        total = F.lit(self.start)
        for name, (good, none, bad) in zip(columns, self.weights, strict=True):
            vote = F.col(name)
            total = total + F.when(vote == GOOD, good).when(vote == BAD, bad).otherwise(none)
        return 1 / (1 + F.exp(-total))


def fit_votes(patterns: dict[tuple[int, ...], int], rules: int, rounds: int = 50) -> VoteModel:
    """Estimate the vote model from how many documents cast each combination of votes.

    There are at most ``3 ** rules`` combinations, whatever the number of documents.
    """

    def model(good_share: float, cast: dict[bool, list[list[float]]]) -> VoteModel:
        weights = tuple(
            tuple(math.log(g / b) for g, b in zip(on_good, on_bad, strict=True))
            for on_good, on_bad in zip(cast[True], cast[False], strict=True)
        )
        return VoteModel(math.log(good_share / (1 - good_share)), weights)

    current = model(PRIOR_GOOD, {k: [list(v)] * rules for k, v in PRIOR_VOTES.items()})
    for _ in range(rounds):
        cast = {k: [[PRIOR_DOCUMENTS * p for p in v] for _ in range(rules)] for k, v in PRIOR_VOTES.items()}
        held = {True: PRIOR_DOCUMENTS * PRIOR_GOOD, False: PRIOR_DOCUMENTS * (1 - PRIOR_GOOD)}
        for votes, documents in patterns.items():
            good = 1 / (1 + math.exp(-max(-700.0, min(700.0, current.log_odds(votes)))))
            for kind, share in ((True, good), (False, 1 - good)):
                held[kind] += share * documents
                for rule, vote in enumerate(votes):
                    cast[kind][rule][1 - vote] += share * documents
        shares = {k: [[n / sum(row) for n in row] for row in rows] for k, rows in cast.items()}
        current = model(held[True] / (held[True] + held[False]), shares)
    return current


def text_measures(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of measures per document; a null text has no words."""
    body = F.coalesce(F.col(text), F.lit(""))
    split = docs.select(F.col(key), body.alias("body"), measures.words(body).alias("words"))
    return split.select(
        key,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("body", measures.BLANKS, "")).cast("long").alias("word_chars"),
        measures.count_of(F.col("body"), SYMBOLS).cast("long").alias("n_symbols"),
        measures.repeated_lines(F.col("body")).cast("long").alias("n_dup_lines"),
        measures.words_in_repeats(F.col("words")).cast("long").alias("n_repeat_words"),
        F.size(measures.lines_with_words(F.col("body"))).alias("n_lines"),
        F.size(F.array_distinct("words")).alias("n_distinct"),
        measures.count_matching(F.col("body"), r"\p{Lu}+").alias("n_capitals"),
        measures.count_of(F.col("body"), "!").alias("n_exclamations"),
        measures.count_matching(F.col("body"), r"[^\p{L}\p{M}\p{N}\s]+").alias("n_marks"),
    )


def judge_quality(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Measures, votes and verdict of every document.

    The votes of documents that pass the two fixed limits below decide how rules are trusted.

    ``base_failed`` marks texts under 10 words, and those with over a fifth of their words in
    repeated windows; these are never kept. All others are kept where the votes make good the
    likelier class (``quality`` of 0.5 or more). Empty and null texts fail; equal texts get
    equal verdicts; an empty table gives no rows; other columns are ignored.
    """
    found = stored(
        text_measures(docs, key, text).select("*", *[r.vote().alias(r.name) for r in RULES]),
        "quality-votes",
    )
    names = [r.name for r in RULES]
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    open_cases = found.where(~failed).groupBy(*names).count().collect()
    patterns = {tuple(row[n] for n in names): row["count"] for row in open_cases}
    quality = fit_votes(patterns, len(RULES)).probability(names)
    return found.select(
        key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (quality >= 0.5)).alias("kept"),
        quality.alias("quality"),
        *names,
    )
