"""A quality classifier: regularised quadratic discriminant analysis of text statistics.

Each class is a normal distribution over transformed statistics of the text, with its own
covariance shrunk towards a diagonal one. A document's score comes from the difference of the
two log densities, computed from Cholesky factors that are worked out once per fit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.llm import measures
from tidelog.llm.storage import stored

SHRINKAGE = 0.1


def statistics() -> dict[str, Column]:
    """Transformed statistics of ``body`` and its ``words``.

    Shares are taken as log(share + 0.05), so that single odd characters hardly count; ten
    words are added to every text, so that very short texts stay near the middle.
    """
    n_words = F.size("words") + F.lit(10.0)
    letters = F.length(F.translate("body", measures.BLANKS, "")) + F.lit(50.0)

    def share(part: Column, whole: Column) -> Column:
        return F.log(part / whole + F.lit(0.05))

    return {
        "length": F.log(n_words) * 0.25,
        "word_length": F.log(letters / n_words),
        "symbols": share(measures.count_of(F.col("body"), "#*$%&|<>{}[]=~^_\\"), n_words),
        "exclamations": share(measures.count_of(F.col("body"), "!?"), n_words),
        "stops": share(measures.count_of(F.col("body"), ".,;:"), n_words),
        "capitals": share(measures.count_matching(F.col("body"), r"\p{Lu}+"), letters),
        "digits": share(measures.count_of(F.col("body"), "0123456789"), letters),
        "variety": F.log((F.size(F.array_distinct("words")) + F.lit(10.0)) / F.sqrt(n_words)),
        "repeated_neighbours": share(
            measures.bind(F.col("words"), lambda w: F.size(F.filter(w, lambda x, i: x == F.get(w, i - 1)))),
            n_words,
        ),
        "repeated_lines": share(measures.repeated_lines(F.col("body")), n_words),
    }


@dataclass(frozen=True)
class Discriminant:
    """Per class (bad, good): mean, inverse Cholesky factor, and constant of the log density."""

    means: tuple[np.ndarray, np.ndarray]
    whiteners: tuple[np.ndarray, np.ndarray]
    constants: tuple[float, float]

    def log_odds(self, names: list[str]) -> Column:
        """Log odds of good: half the difference of squared Mahalanobis distances, plus constants."""
        total = F.lit(float(self.constants[1] - self.constants[0]))
        for mean, whitener, sign in zip(self.means, self.whiteners, (0.5, -0.5), strict=True):
            for row in whitener:
                terms = [F.lit(float(w)) * (F.col(n) - F.lit(float(m))) for w, n, m in zip(row, names, mean, strict=True) if w]
                total = total + F.lit(sign) * F.pow(sum(terms[1:], terms[0]), F.lit(2.0))
        return total


def fit(labelled: DataFrame, names: list[str], label: str, shrinkage: float = SHRINKAGE) -> Discriminant | None:
    """Fit both classes from sums over all labelled rows; None unless both classes occur.

    Spark adds up counts, sums and products per class, so the driver sees two rows.
    """
    pairs = [(a, b) for i, a in enumerate(names) for b in names[: i + 1]]
    sums = labelled.groupBy(label).agg(
        F.count("*").alias("n"), F.array(*[F.sum(n) for n in names]).alias("first"),
        F.array(*[F.sum(F.col(a) * F.col(b)) for a, b in pairs]).alias("second"),
    )
    found = {int(row[label]): row for row in sums.where(F.col(label).isin(0, 1)).collect()}
    if len(found) < 2:
        return None
    means, spreads, counts = [], [], []
    size = len(names)
    for kind in (0, 1):
        n, mean = found[kind]["n"], np.array(found[kind]["first"]) / found[kind]["n"]
        second = np.zeros((size, size))
        second[np.tril_indices(size)] = np.array(found[kind]["second"]) / n
        second = second + np.tril(second, -1).T
        means.append(mean)
        spreads.append(second - np.outer(mean, mean))
        counts.append(n)
    pooled = (counts[0] * spreads[0] + counts[1] * spreads[1]) / sum(counts)
    whiteners, constants = [], []
    for spread, n in zip(spreads, counts, strict=True):
        weight = shrinkage + (1 - shrinkage) * size / (size + n)
        target = np.diag(np.diag(spread) * (1 - weight) + np.diag(pooled) * weight + 1e-3)
        factor = np.linalg.cholesky((1 - weight) * spread + weight * target)
        whiteners.append(np.linalg.inv(factor))
        constants.append(float(np.log(n / sum(counts)) - np.log(np.diag(factor)).sum()))
    return Discriminant(tuple(means), tuple(whiteners), tuple(constants))


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column) -> DataFrame:
    """``score`` (0 to 1, higher is better) and ``predicted`` for every document.

    The fit uses the labelled documents for which ``learn_from`` (an expression over
    ``doc_id``) holds; null labels and labels other than 0 and 1 are left out. Null texts
    count as empty and are scored like any text. Without both classes to learn from, every
    score is 0.5. Repeated rows are scored alike; an empty table gives no rows.
    """
    body = F.coalesce("text", F.lit("")).alias("body")
    split = docs.select("doc_id", body, measures.words(F.col("text")).alias("words"))
    columns = statistics()
    measured = stored(split.select("doc_id", *[c.cast("double").alias(n) for n, c in columns.items()]), "text-statistics")
    names = list(columns)
    known = labels.where(learn_from).select("doc_id", F.col("quality").alias("label")).dropna()
    model = fit(measured.where(learn_from).join(known, "doc_id"), names, "label")
    odds = model.log_odds(names) if model else F.lit(0.0)
    score = 1 / (1 + F.exp(-F.greatest(F.lit(-500.0), F.least(F.lit(500.0), odds))))
    return measured.select("doc_id", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))
