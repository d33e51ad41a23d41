"""Language of a text by its nearest centroid of letter n-grams."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 4096
PIECE = 1_000_000


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point: its lower-case letter, or a blank if it is no letter."""
    folded = np.full(0x110000, 32, dtype=np.uint32)
    for code in range(0x110000):
        c = chr(code)
        if c.isalpha():
            folded[code] = ord(c.lower()[0])
        elif unicodedata.combining(c):
            folded[code] = code
    return folded


def ngram_counts(text: str) -> np.ndarray:
    """Counts of a text's letter trigrams, hashed to ``BINS``; words are set off by one blank."""
    counts = np.zeros(BINS, dtype=np.float32)
    for at in range(0, len(text), PIECE):
        piece = f" {text[at:at + PIECE]} ".encode("utf-32-le", "surrogatepass")
        codes = _letters()[np.frombuffer(piece, dtype="<u4")]
        blank = codes == 32
        codes = codes[~(blank & np.append(False, blank[:-1]))]
        mixed = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1]) * np.uint32(0x85EBCA77) + codes[2:]
        mixed ^= mixed >> np.uint32(15)
        mixed *= np.uint32(0xC2B2AE3D)
        counts += np.bincount(mixed >> np.uint32(20), minlength=BINS)
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    size = np.linalg.norm(rows, axis=-1, keepdims=True)
    return rows / np.where(size > 0, size, 1)


@dataclass(frozen=True)
class LanguageCentroids:
    """Centroids of TF-IDF vectors, several per language.

    ``low`` is the cosine that nearly all fitted texts reach when they have ``sizes``
    different n-grams: short texts are far from every centroid, long ones are not.
    """

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    language_of: np.ndarray
    sizes: np.ndarray
    low: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.log1p(counts) * self.idf)

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest centroid's language, and the cosine to it."""
        cosines = self.vectors(counts) @ self.centroids.T
        best = cosines.argmax(axis=1)
        return self.language_of[best], np.clip(cosines[np.arange(len(best)), best], 0, 1)

    def usual_low(self, counts: np.ndarray) -> np.ndarray:
        """``low`` for as many different n-grams as each text has."""
        return np.interp(np.log2(np.maximum(1, np.count_nonzero(counts, axis=1))), np.log2(self.sizes), self.low)


def _cosines_by_size(counts: np.ndarray, idf: np.ndarray, centres: np.ndarray,
                     random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Number of different n-grams of each text, and its cosine to its row of ``centres``.

    Texts count whole and with a half, a quarter, ... of their n-grams, as short texts.
    """
    sizes, cosines = [np.zeros(0, np.int64)], [np.zeros(0)]
    while len(counts):
        sizes.append(np.count_nonzero(counts, axis=1))
        cosines.append((_unit(np.log1p(counts) * idf) * centres).sum(axis=1))
        counts = random.binomial(counts.astype(np.int64), 0.5).astype(np.float32)
        enough = np.count_nonzero(counts, axis=1) >= 4
        counts, centres = counts[enough], centres[enough]
    return np.concatenate(sizes), np.concatenate(cosines)


def _low_by_size(sizes: np.ndarray, cosines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cosine that 99% of the texts of about one size reach, for sizes that double."""
    level = np.log2(np.maximum(1, sizes)).astype(int)
    levels = np.unique(level)
    if not len(levels):
        return np.ones(1), np.zeros(1)
    low = np.array([np.quantile(cosines[level == k], 0.01) for k in levels])
    middle = np.array([np.exp2(np.log2(np.maximum(1, sizes[level == k])).mean()) for k in levels])
    return middle, np.maximum.accumulate(low)


def fit_centroids(labelled: DataFrame, sample_docs: int = 2_500, per_language: int = 3,
                  seed: int = 7) -> LanguageCentroids:
    """Fit centroids to ``labelled`` (doc_id, text, lang).

    About ``sample_docs`` documents are used, in equal parts per language as far as
    there are so many, chosen by a hash of doc_id; their n-gram counts are what the
    driver gets.  Rows with a null text or lang, or without letters, teach nothing.
    The usual cosines are those of the sample to its own centroids, each text being
    left out of the centroid that it is compared with.
    """
    usable = labelled.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    share = sample_docs // max(1, len(sizes))
    keep = F.lit(False)
    draw = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(seed)), F.lit(1_000_000))
    for lang, size in sizes.items():
        keep = keep | ((F.col("lang") == lang) & (draw < int(1_000_000 * min(1, share / size))))

    @F.pandas_udf("binary")
    def counted(texts: pd.Series) -> pd.Series:
        return pd.Series([ngram_counts(t).tobytes() for t in texts])

    rows = usable.where(keep).select("lang", counted("text").alias("counts")).toPandas()
    counts = np.stack([np.frombuffer(c, np.float32) for c in rows["counts"]]) if len(rows) else np.zeros((0, BINS), np.float32)
    some = counts.sum(axis=1) > 0
    counts, langs = counts[some], rows["lang"].to_numpy()[some] if len(rows) else np.array([], dtype=object)
    del rows
    idf = (np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0))) + 1).astype(np.float32)
    names = sorted(set(langs))
    vectors = _unit(np.log1p(counts) * idf)
    random = np.random.default_rng(seed)
    centroids, owners, measured = [np.zeros((0, BINS))], [], []
    for k, name in enumerate(names):
        own = vectors[langs == name]
        centres = own[random.permutation(len(own))[:per_language]]
        for _ in range(10):
            nearest = (own @ centres.T).argmax(axis=1)
            centres = _unit(np.stack([own[nearest == c].sum(axis=0) if (nearest == c).any() else centres[c]
                                      for c in range(len(centres))]))
        centroids.append(centres)
        owners += [k] * len(centres)
        others = np.stack([own[nearest == c].sum(axis=0) for c in range(len(centres))])[nearest] - own
        shared = np.bincount(nearest)[nearest] > 1
        measured.append(_cosines_by_size(counts[langs == name][shared], idf, _unit(others[shared]), random))
    sizes, low = _low_by_size(*(np.concatenate([m[i] for m in measured] or [[]]) for i in (0, 1)))
    return LanguageCentroids(names, idf, np.concatenate(centroids).astype(np.float32),
                             np.array(owners, dtype=np.int64), sizes, low)


def language_column(text: Column, model: LanguageCentroids, reject_below: float = 0.4) -> Column:
    """Language of a text: struct of lang_pred, score and ``rejected``.

    ``score`` is the cosine to the nearest centroid.  A text that is null, or has no
    letter, is ``und`` with score 0 and rejected.  So is any text whose cosine is under
    ``reject_below`` times what fitted texts with as many different n-grams usually reach
    at least; it keeps the nearest language as its name.
    """
    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = np.full(len(texts), "und", dtype=object), np.zeros(len(texts))
        least = np.zeros(len(texts))
        for at in range(0, len(texts), 500):
            counts = np.stack([ngram_counts(t or "") for t in texts[at:at + 500]])
            lettered = np.array([any(map(str.isalpha, t or "")) for t in texts[at:at + 500]])
            if lettered.any() and model.languages:
                language, cosine = model.nearest(counts[lettered])
                names[at:at + 500][lettered] = np.array(model.languages, dtype=object)[language]
                scores[at:at + 500][lettered] = cosine
                least[at:at + 500][lettered] = reject_below * model.usual_low(counts[lettered])
        return pd.DataFrame({"lang_pred": names, "score": scores, "rejected": (scores == 0) | (scores < least)})

    return predict(text)


def identify_languages(docs: DataFrame, model: LanguageCentroids, reject_below: float = 0.4) -> DataFrame:
    """doc_id, lang_pred, score and rejected of every row of ``docs`` (doc_id, text), whole texts read."""
    return docs.select("doc_id", language_column(docs["text"], model, reject_below).alias("p")).select("doc_id", "p.*")
