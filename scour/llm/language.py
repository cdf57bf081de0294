"""Language identification with string kernels.

The kernel of two texts is the number of character n-grams (of several lengths) that
occur in both, over the geometric mean of how many each has. A few landmark texts stand
for the training sample (Nystroem approximation), one-versus-rest kernel ridge
regression is fitted on them, and texts are scored in batches: presence matrix times
landmark matrix times weights.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
SPACE = 32
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def letter_table() -> np.ndarray:
    """For each code point, its own value if it is a letter or a combining mark, else a space."""
    points = np.arange(0x110000, dtype=np.uint32)
    keep = np.fromiter((unicodedata.category(chr(i))[0] in "LM" for i in range(0x110000)), bool, 0x110000)
    return np.where(keep, points, SPACE).astype(np.uint32)


def ngram_presence(text: str, letters: np.ndarray, longest: int, bits: int, out: np.ndarray) -> bool:
    """Mark in ``out`` (2**bits flags) the n-grams of 1 to ``longest`` characters of the
    text in lower case, with runs of anything but letters read as one space. False if
    the text has no letter."""
    c = letters[np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)]
    word = c != SPACE
    if not any(map(str.isalpha, text)):  # marks alone, as after an emoji, are no letters
        return False
    c = c[word | np.concatenate(([True], word[:-1]))]
    c = np.concatenate(([SPACE], c, [SPACE])).astype(np.uint64)
    h = np.zeros(len(c), np.uint64)
    for n in range(1, longest + 1):
        if n > len(c):
            break
        h = (h[: len(c) - n + 1] + c[n - 1 :] + np.uint64(n)) * _FACTOR
        h ^= h >> np.uint64(29)
        out[h >> np.uint64(64 - bits) if n == 1 else (h * _FACTOR) >> np.uint64(64 - bits)] = 1
    return True


@dataclass
class KernelModel:
    """Landmarks and weights of a fitted classifier."""

    classes: list[str]
    longest: int
    bits: int
    columns: np.ndarray  # n-gram buckets that any landmark has
    landmarks: np.ndarray  # (columns, landmarks), each scaled by the root of its n-gram count
    weights: np.ndarray  # (landmarks, classes)

    def scores(self, texts, letters: np.ndarray, batch: int = 128) -> tuple[np.ndarray, np.ndarray]:
        """Class scores of each text, and whether it has a letter."""
        has, parts = np.zeros(len(texts), bool), []
        flags = np.zeros(2**self.bits, np.uint8)
        for at in range(0, len(texts), batch):
            some = texts[at : at + batch]
            present = np.zeros((len(some), len(self.columns)), np.float32)
            size = np.ones((len(some), 1), np.float32)
            for i, t in enumerate(some):
                flags[:] = 0
                if ngram_presence(t, letters, self.longest, self.bits, flags):
                    has[at + i] = True
                    present[i] = flags[self.columns]
                    size[i] = np.sqrt(np.count_nonzero(flags))
            parts.append((present @ self.landmarks / size) @ self.weights)
        return np.concatenate(parts) if parts else np.zeros((0, len(self.classes))), has


def fit_kernel_model(
    texts: list[str], labels: list[str], landmarks: int = 64, longest: int = 4, bits: int = 18, ridge: float = 1e-2, seed: int = 7
) -> KernelModel:
    """Fit one-versus-rest kernel ridge regression on labelled texts."""
    letters = letter_table()
    classes = sorted(set(labels))
    flags, present, kept = np.zeros(2**bits, np.uint8), [], []
    for t, label in zip(texts, labels, strict=True):
        flags[:] = 0
        if ngram_presence(t, letters, longest, bits, flags):
            present.append(np.flatnonzero(flags))
            kept.append(label)
    labels = np.array(kept)
    rng, chosen = np.random.default_rng(seed), []
    for c in classes:  # as many landmarks of each class, where it has them
        own = np.flatnonzero(labels == c)
        chosen += list(rng.permutation(own)[: max(1, landmarks // len(classes))])
    columns = np.unique(np.concatenate([present[i] for i in chosen]))

    def rows(some) -> np.ndarray:
        """Presence of the landmarks' n-grams, over the root of the text's n-gram count."""
        out = np.zeros((len(some), len(columns)), np.float32)
        for i, own in enumerate(some):
            out[i, np.searchsorted(columns, np.intersect1d(own, columns, assume_unique=True))] = len(own) ** -0.5
        return out

    scaled = rows([present[i] for i in chosen]).T
    near = np.vstack([rows(present[i : i + 128]) @ scaled for i in range(0, len(present), 128)])
    values, vectors = np.linalg.eigh(near[chosen].astype(np.float64))
    good = values > 1e-6 * values.max()
    root = vectors[:, good] / np.sqrt(values[good])
    features = near @ root
    target = (labels[:, None] == np.array(classes)[None, :]).astype(np.float64)
    solved = np.linalg.solve(features.T @ features + ridge * len(labels) / 100 * np.eye(features.shape[1]), features.T @ target)
    return KernelModel(classes, longest, bits, columns, scaled, (root @ solved).astype(np.float32))


def training_sample(docs: DataFrame, text: Column, label: Column, per_class: int, most_chars: int, key: Column) -> tuple[list[str], list[str]]:
    """At most ``per_class`` texts of each label, none longer than ``most_chars``."""
    rows = docs.select(text.alias("t"), label.alias("l"), F.xxhash64(key, text).alias("k")).where(
        F.col("t").isNotNull() & F.col("l").isNotNull() & (F.length("t") <= most_chars)
    )
    first = rows.withColumn("n", F.row_number().over(Window.partitionBy("l").orderBy("k", "t"))).where(F.col("n") <= per_class)
    got = sorted((r.l, r.k, r.t) for r in first.collect())
    return [t for _, _, t in got], [x for x, _, _ in got]


def identify_language(
    docs: DataFrame,
    training: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "lang",
    per_class: int = 250,
    most_chars: int = 20_000,
    landmarks: int = 64,
) -> DataFrame:
    """All columns of ``docs`` with ``lang_pred`` and ``score`` (0 to 1) of every whole text.

    The model is fitted on at most ``per_class`` labelled texts of each language in
    ``training``, of at most ``most_chars`` characters each; prediction reads only the
    text. A text that is null or has no letter is ``und`` with score 0, as is every text
    when ``training`` has no labelled text. Columns named like the two new ones are replaced.
    """
    texts, labels = training_sample(training, F.col(text), F.col(label), per_class, most_chars, F.col(doc_id))
    keep = docs.drop("lang_pred", "score")
    if not any(c.isalpha() for t in texts for c in t):
        return keep.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    model = fit_kernel_model(texts, labels, landmarks)

    @F.pandas_udf("struct<lang_pred:string,score:double>")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        letters = letter_table()
        for batch in batches:
            scores, has = model.scores(batch.fillna("").tolist(), letters)
            best = scores.argmax(axis=1) if len(scores) else np.zeros(0, int)
            names = np.where(has, np.array(model.classes, object)[best], UNDETERMINED)
            top = np.where(has, np.clip(scores.max(axis=1, initial=0), 0, 1), 0.0)
            yield pd.DataFrame({"lang_pred": names, "score": top.astype(float)})

    # otherwise a later filter on the language would predict it a second time, in a Python process more
    predict = predict.asNondeterministic()
    return keep.withColumn("_p", predict(F.col(text))).select(*keep.columns, "_p.lang_pred", "_p.score")
