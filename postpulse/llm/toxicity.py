"""Toxicity of whole texts by a classifier that is fair to neutral mentions of groups."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.decontaminate import plain
from postpulse.llm.shared import draw_labelled

# Terms for people of a group; each can stand for the others of its line in a sentence.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab", "native"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("disabled", "deaf", "blind", "autistic"),
)
STEMS = (4, 5)


def text_features(text: str) -> set[str]:
    """The distinct words of a text, and the first letters of longer ones marked with ``*``.

    Word beginnings let a word's other forms share its weight.
    """
    words = set(plain(text).split())
    return words.union(*({w[:n] + "*" for w in words if len(w) > n} for n in STEMS))


def swapped_text(text: str, terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> str:
    """``text`` in plain words, with each identity term replaced by the next of its line."""
    after = {term: line[(k + 1) % len(line)] for line in terms for k, term in enumerate(line)}
    return " ".join(after.get(w, w) for w in plain(text).split())


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of features that are present, and the score of a text without any."""

    weights: dict[str, float]
    base: float

    def score(self, text: str) -> float:
        total = self.base + sum(self.weights[f] for f in text_features(text) & self.weights.keys())
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def fit_weights(texts: list[np.ndarray], swapped: list[np.ndarray], toxic: np.ndarray, size: int,
                swap_penalty: float, ridge: float, rounds: int = 800) -> tuple[np.ndarray, float]:
    """Logistic regression on feature numbers, with a penalty on score changes by a swap.

    Minimises the mean log loss, plus ``swap_penalty`` times the mean squared change of
    a text's log-odds when its identity terms are swapped, plus a ridge penalty.
    """
    n = len(texts)

    def table(rows: list[np.ndarray]):
        owner, feature = np.repeat(np.arange(n), [len(r) for r in rows]), np.concatenate([*rows, []]).astype(int)
        return (lambda w: np.bincount(owner, w[feature], n)), (lambda r: np.bincount(feature, r[owner], size))

    (odds, back), (swapped_odds, swapped_back) = table(texts), table(swapped)
    moved = np.flatnonzero([not np.array_equal(a, b) for a, b in zip(texts, swapped)])
    weights = ahead = np.zeros(size)
    base = base_ahead = float(np.log((toxic.mean() + 1e-3) / (1 - toxic.mean() + 1e-3)))
    probe = np.ones(size)
    for _ in range(15):
        change = np.zeros(n)
        change[moved] = (odds(probe) - swapped_odds(probe))[moved]
        probe = back(odds(probe)) / (4 * n) + 2 * swap_penalty * (back(change) - swapped_back(change)) / n
        steepest = max(np.linalg.norm(probe), 1e-6)
        probe /= steepest
    step, pace = 1 / (1.5 * steepest + ridge + 0.25), 1.0
    for _ in range(rounds):
        z = odds(ahead)
        error = (1 / (1 + np.exp(-(z + base_ahead))) - toxic) / n
        slope = back(error) + ridge * ahead
        if len(moved) and swap_penalty:
            change = np.zeros(n)
            change[moved] = 2 * swap_penalty * (z - swapped_odds(ahead))[moved] / n
            slope += back(change) - swapped_back(change)
        new, new_base = ahead - step * slope, base_ahead - step * error.sum()
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead, base_ahead = new + (pace - 1) / faster * (new - weights), new_base + (pace - 1) / faster * (new_base - base)
        weights, base, pace = new, new_base, faster
    return weights, base


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_docs: int = 12_000, features: int = 3_000,
                 min_docs: int = 4, swap_penalty: float = 1.0, ridge: float = 1e-5, seed: int = 11) -> ToxicityModel:
    """Fit the classifier to the texts of ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic 0/1).

    At most ``sample_docs`` labelled documents are used (see ``draw_labelled``), half of
    them toxic as far as there are so many; the base is set back to the true share.
    Of all features in at least ``min_docs`` of them, Spark keeps the ``features`` that tell
    the classes apart best, besides the identity terms.  Rows with a null label teach
    nothing, null texts count as empty, and repeated rows of a document count once.
    Without labels of both kinds the model gives every text the score of the kind there is.
    """
    sample, share = draw_labelled(docs, labels, "toxic", sample_docs, seed)
    if len(share) < 2:
        return ToxicityModel({}, 6.0 if 1 in share else -6.0)

    @F.pandas_udf("array<string>")
    def featured(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(text_features(t)) for t in texts], dtype=object)

    drawn = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic_docs, clean_docs = drawn.get(1, 0) + 1.0, drawn.get(0, 0) + 1.0
    apart = F.abs(F.col("toxic") / toxic_docs - (F.col("docs") - F.col("toxic")) / clean_docs) / F.sqrt(
        F.col("docs") / (toxic_docs + clean_docs))
    chosen = (sample.select("toxic", F.explode(featured("text")).alias("feature"))
              .groupBy("feature").agg(F.count("*").alias("docs"), F.sum("toxic").alias("toxic"))
              .where(F.col("docs") >= min_docs).orderBy(apart.desc(), "feature").limit(features).collect())
    names = sorted({r["feature"] for r in chosen} | {t for line in IDENTITY_TERMS for t in line})
    number = {name: k for k, name in enumerate(names)}

    @F.pandas_udf("own array<int>, swapped array<int>")
    def numbered(texts: pd.Series) -> pd.DataFrame:
        find = lambda t: sorted(number[f] for f in text_features(t) & number.keys())
        return pd.DataFrame({"own": [find(t) for t in texts], "swapped": [find(swapped_text(t)) for t in texts]})

    rows = sample.select("toxic", numbered("text").alias("f")).select("toxic", "f.*").toPandas()
    weights, base = fit_weights([np.asarray(r) for r in rows["own"]], [np.asarray(r) for r in rows["swapped"]],
                                rows["toxic"].to_numpy(dtype=float), len(names), swap_penalty, ridge)
    base += float(np.log(share[0] / share[1]))
    return ToxicityModel({n: float(w) for n, w in zip(names, weights) if abs(w) > 1e-4}, base)


def toxicity_column(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of a whole text, higher for toxic ones; null counts as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(F.coalesce(text, F.lit("")))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """doc_id, score and predicted (1 from ``threshold`` on) of every row of ``docs`` (doc_id, text)."""
    return (docs.select("doc_id", toxicity_column(docs["text"], model).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
