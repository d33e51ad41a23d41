"""Quality of whole texts by how well dictionaries of good and bad text compress them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from operator import eq

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.shared import draw_labelled

# Texts are compressed in pieces of so many bytes, each with the whole dictionary: in one
# long frame a text's own beginning would soon replace the dictionary.
PIECE = 256
LEVEL = 3
# Compressed bytes a byte under which a text counts as redundant.
REDUNDANT = 0.3
_LOWER = {c: None for c in range(0x250) if chr(c).islower()}


def views(text: str) -> tuple[bytes, bytes]:
    """A text, and its outline: what remains without lower-case letters."""
    return text.encode("utf-8", "surrogatepass"), text.translate(_LOWER).encode("utf-8", "surrogatepass")


def pieces(view: bytes) -> list[bytes]:
    return [view[at:at + PIECE] for at in range(0, len(view), PIECE)] or [b""]


def build_dictionary(samples: list[bytes], size: int) -> bytes:
    """A zstandard dictionary of ``samples``; too few to train one are taken as they are."""
    try:
        return zstandard.train_dictionary(size, samples, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:] or b"        "


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    known = zstandard.ZstdCompressionDict(dictionary)
    known.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=known, write_content_size=False, write_dict_id=False,
                                    write_checksum=False)


@dataclass(frozen=True)
class QualityModel:
    """Per view the dictionaries of bad and of good text, and how sizes become a score."""

    dictionaries: tuple[tuple[bytes, bytes], ...]
    weights: tuple[float, ...]
    base: float

    def score(self, text: str) -> float:
        odds = self.base
        if self.weights:
            odds += float(np.dot(self.weights, size_differences(text, self.dictionaries)))
        return float(1 / (1 + np.exp(-np.clip(odds, -500, 500))))


@lru_cache(maxsize=2)
def compressors(dictionaries: tuple[tuple[bytes, bytes], ...]) -> list[tuple[zstandard.ZstdCompressor, ...]]:
    return [tuple(map(compressor, pair)) for pair in dictionaries]


def size_differences(text: str, dictionaries: tuple[tuple[bytes, bytes], ...]) -> list[float]:
    """How much smaller the dictionary of good text makes each view than that of bad text.

    The differences are shares of both sizes together, from -1 to 1.  Last comes how far
    the text itself compresses below ``REDUNDANT``, as a logarithm (0: it does not).
    """
    found, redundancy = [], []
    for view, (bad, good) in zip(views(text), compressors(dictionaries)):
        parts = pieces(view)
        with_bad, with_good = (sum(len(c.compress(p)) for p in parts) for c in (bad, good))
        found.append((with_bad - with_good) / (with_bad + with_good))
        redundancy.append(min(0.0, float(np.log((with_bad + with_good) / (2 * len(view) + 8) / REDUNDANT))))
    return [*found, redundancy[0]]


def fit_logistic(rows: np.ndarray, labels: np.ndarray, weight: np.ndarray,
                 ridge: float = 1e-2) -> tuple[np.ndarray, float]:
    """Weights and base of a logistic regression, by Newton's method on scaled columns."""
    middle, spread = rows.mean(axis=0), rows.std(axis=0) + 1e-9
    table = np.column_stack([(rows - middle) / spread, np.ones(len(rows))])
    found = np.zeros(table.shape[1])
    for _ in range(50):
        expected = 1 / (1 + np.exp(-np.clip(table @ found, -30, 30)))
        bend = weight * expected * (1 - expected) + 1e-9
        found += np.linalg.solve((table.T * bend) @ table + ridge * np.eye(len(found)),
                                 table.T @ (weight * (labels - expected)) - ridge * found)
    return found[:-1] / spread, float(found[-1] - found[:-1] @ (middle / spread))


def fit_quality(docs: DataFrame, labels: DataFrame, sample_docs: int = 6_000, pieces_a_doc: int = 12,
                dictionary_size: int = 32_768, seed: int = 23) -> QualityModel:
    """Fit the classifier to the texts of ``docs`` (doc_id, text) with ``labels`` (doc_id, quality 0/1).

    At most ``sample_docs`` labelled documents are used, as many of each label if there are
    so many (see ``draw_labelled``).  One half gives up to ``pieces_a_doc`` pieces each, spread
    over the whole text, to the dictionaries; on the other half the size differences are
    calibrated to the share of good documents.  Null texts count as empty, rows with a null
    label teach nothing and repeated rows of a document count once.  Without labels of both
    kinds every text gets the score of the kind there is (no labels: that of good text).
    """
    sample, share = draw_labelled(docs, labels, "quality", sample_docs, seed)
    if len(share) < 2:
        return QualityModel((), (), -6.0 if 0 in share else 6.0)

    @F.pandas_udf("array<array<binary>>")
    def spread_pieces(texts: pd.Series) -> pd.Series:
        def some(parts: list[bytes]) -> list[bytes]:
            return [parts[k] for k in np.unique(np.linspace(0, len(parts) - 1, pieces_a_doc).astype(int))]
        return pd.Series([[some(pieces(v)) for v in views(t)] for t in texts], dtype=object)

    part = F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.lit(2))
    taught = sample.where(part == 0).select("quality", spread_pieces("text").alias("views")).collect()
    dictionaries = tuple(
        tuple(build_dictionary([bytes(p) for r in taught if r["quality"] == quality for p in r["views"][k] if len(p) > 8],
                               dictionary_size) for quality in (0, 1)) for k in range(2))

    @F.pandas_udf("array<double>")
    def differences(texts: pd.Series) -> pd.Series:
        return pd.Series([size_differences(t, dictionaries) for t in texts], dtype=object)

    rows = sample.where(part == 1).select("quality", differences("text").alias("sizes")).collect()
    good = np.array([r["quality"] for r in rows], dtype=float)
    if len(set(good)) < 2:
        return QualityModel(dictionaries, (60.0, 0.0, 0.0), 0.0)
    weight = np.where(good == 1, 1 / share[1], 1 / share[0])
    weights, base = fit_logistic(np.array([r["sizes"] for r in rows]), good, weight)
    return QualityModel(dictionaries, tuple(map(float, weights)), base)


def quality_column(text: Column, model: QualityModel) -> Column:
    """Score from 0 to 1 of a whole text, higher for good ones; null counts as empty."""
    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series([model.score(t) for t in texts], dtype="float64")

    return score(F.coalesce(text, F.lit("")))


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.7) -> DataFrame:
    """doc_id, score and predicted (1 from ``threshold`` on) of every row of ``docs`` (doc_id, text).

    Repeated rows are scored each; an empty table gives no rows; other columns are ignored.
    """
    return (docs.select("doc_id", quality_column(docs["text"], model).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
