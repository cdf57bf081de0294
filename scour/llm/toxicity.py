"""Toxicity scores from a classifier that ignores which group a text is about.

A text is the set of its words and word beginnings. The features that tell toxic from
other labelled texts best enter a logistic regression. Labelled texts are also read with
every identity term swapped for another of its kind ("women" for "men"), and the fit
penalises any change of the score that the swap makes. So a group that is mentioned often in
toxic texts doesn't make neutral mentions of it toxic: the weight moves to the words that
insult.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Neutral names of groups; each is swapped for the next in its row.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("black", "white", "asian", "latino"),
    ("immigrants", "natives", "refugees"),
    ("disabled", "deaf", "blind"),
)
#: Lengths of word beginnings, which inflected and compound forms share.
STARTS = (4, 5, 6)

_WORD = re.compile(r"[^\W\d_]+")


def features(words: Iterable[str]) -> set[str]:
    """The words, and the beginnings of longer ones marked with a star."""
    words = set(words)
    return words | {f"{w[:n]}*" for w in words for n in STARTS if len(w) > n}


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of features, and the score (as log-odds) of a text that has none of them."""

    weights: dict[str, float]
    intercept: float

    def score(self, text: str | None) -> float:
        odds = self.intercept + sum(self.weights.get(f, 0.0) for f in features(words_of(text)))
        return float(1 / (1 + np.exp(-np.clip(odds, -500, 500))))


def _feature_counts(texts: DataFrame) -> DataFrame:
    """How many toxic and other texts have each feature."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: dict[bool, Counter] = {True: Counter(), False: Counter()}
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                seen[bool(toxic)].update(features(words_of(text)))
            found = list(seen[True].keys() | seen[False].keys())
            yield pd.DataFrame({"feature": found, "toxic": [seen[True][f] for f in found], "other": [seen[False][f] for f in found]})

    counts = texts.mapInPandas(count, "feature string, toxic bigint, other bigint")
    return counts.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def _most_telling(counts: DataFrame, n_toxic: int, n_other: int, most: int) -> list[str]:
    """The features with the largest likelihood ratio between the two kinds of texts."""
    n = n_toxic + n_other
    with_it = F.col("toxic") + F.col("other")
    cells = [
        (F.col("toxic"), with_it * n_toxic / n),
        (F.col("other"), with_it * n_other / n),
        (n_toxic - F.col("toxic"), (n - with_it) * n_toxic / n),
        (n_other - F.col("other"), (n - with_it) * n_other / n),
    ]
    gain = sum((F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0) for seen, expected in cells), F.lit(0.0))
    best = counts.where(with_it > 1).orderBy(gain.desc(), "feature").limit(most)
    return [r["feature"] for r in best.select("feature").collect()]


def _fit(x: np.ndarray, toxic: np.ndarray, changes: np.ndarray, ridge: float, fairness: float) -> tuple[np.ndarray, float]:
    """Newton's method on the log-likelihood less both penalties. ``changes`` has a row for
    each swapped text: its features less those of the original."""
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.diag(np.append(np.full(x.shape[1] - 1, ridge), 1e-6))
    penalty[:-1, :-1] += fairness * changes.T @ changes
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -500, 500)))
        bend = (x * (p * (1 - p))[:, None]).T @ x + penalty
        step = np.linalg.solve(bend, x.T @ (toxic - p) - penalty @ w)
        w += step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-5:
            break
    return w[:-1], float(w[-1])


def fit_toxicity(
    labelled: DataFrame,
    text: str = "text",
    toxic: str = "toxic",
    identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
    most_features: int = 400,
    ridge: float = 1.0,
    fairness: float = 10.0,
) -> ToxicityModel:
    """A classifier learned from texts labelled 1 (toxic) or 0.

    ``labelled`` should hold a bounded number of texts: of each, the driver gets which of
    ``most_features`` features it has. ``fairness`` weighs the squared change of the log-odds that a
    swap of identity terms makes. Null texts count as empty, rows without a label are
    ignored, and repeated rows count as often as they occur. If no text or only one kind
    of label is left, every text gets the same score, near the share of toxic ones.
    """
    texts = labelled.select(F.col(text).alias("text"), F.col(toxic).cast("int").alias("toxic")).where("toxic is not null")
    n, n_toxic = texts.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if n_toxic in (0, n):
        return ToxicityModel({}, float(np.log((n_toxic + 0.5) / (n - n_toxic + 0.5))))
    chosen = _most_telling(_feature_counts(texts), n_toxic, n - n_toxic, most_features)
    place = {f: i for i, f in enumerate(chosen)}
    swapped = {a: b for row in identity_terms for a, b in zip(row, (*row[1:], row[0]), strict=True)}

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = lambda words: [place[f] for f in features(words) if f in place]
        for batch in batches:
            words = [words_of(t) for t in batch["text"]]
            other = [known(swapped.get(w, w) for w in own) if any(w in swapped for w in own) else None for own in words]
            yield pd.DataFrame({"toxic": batch["toxic"], "own": [known(w) for w in words], "other": other})

    rows = texts.mapInPandas(encode, "toxic int, own array<int>, other array<int>").toPandas()

    def matrix(sets: Iterable[Iterable[int]], n: int) -> np.ndarray:
        out = np.zeros((n, len(chosen)))
        for row, places in zip(out, sets, strict=True):
            row[list(places)] = 1
        return out

    both = rows[rows["other"].notna()]
    changes = matrix(both["other"], len(both)) - matrix(both["own"], len(both))
    weights, intercept = _fit(matrix(rows["own"], len(rows)), rows["toxic"].to_numpy(float), changes, ridge, fairness)
    return ToxicityModel(dict(zip(chosen, weights.tolist(), strict=True)), intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, from 0 to 1 and higher for toxic texts, and ``predicted`` (1 from 0.5 on).

    Every row and column stays, but for earlier columns of these two names. Null and empty texts get the
    score of a text without any known feature.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype=float)

    scored = docs.withColumn("score", score(F.col(text)))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
