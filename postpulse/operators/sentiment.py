"""Sentiment scoring: the lexicon backend, enrichment and a pluggable model backend.

The lexicon backend scores in column expressions, so it runs inside whole-stage
code generation with no Python worker and no shuffle: tokens are the first 510
runs of the letters a-z in the lower-cased text, each known token adds its
term weight, ``z`` is half the sum, the label is POSITIVE for ``z >= 0`` and the
confidence is ``sigmoid(|z|)`` to 4 decimals.  Blank text never reaches a model
and gets ("NEUTRAL", 0.0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.functions.text import col_, input_text, is_blank, post_type

MAX_TOKENS = 510
TOKEN_PATTERN = "[a-z]+"

NEUTRAL, POSITIVE, NEGATIVE = "NEUTRAL", "POSITIVE", "NEGATIVE"
LABELS = (POSITIVE, NEGATIVE, NEUTRAL)


class LexiconModel:
    """Term weights as a map literal; scoring is pure column arithmetic."""

    name = "lexicon"

    def __init__(self, weights: dict[str, int]):
        self.weights = dict(sorted(weights.items()))

    @classmethod
    def from_table(cls, lexicon: DataFrame) -> "LexiconModel":
        """Load a (term, weight) table: a model parameter, which does not grow with the data."""
        return cls({r["term"]: int(r["weight"]) for r in lexicon.select("term", "weight").collect()})

    def _weight_map(self) -> Column:
        terms = list(self.weights)
        if not terms:
            return F.create_map().cast(T.MapType(T.StringType(), T.IntegerType()))
        return F.map_from_arrays(F.array(*[F.lit(t) for t in terms]),
                                 F.array(*[F.lit(int(self.weights[t])) for t in terms]))

    def raw_score(self, text: str | Column) -> Column:
        """Half the summed weight of the first 510 a-z tokens of the lower-cased text."""
        tokens = F.slice(F.regexp_extract_all(F.lower(col_(text)), F.lit(TOKEN_PATTERN), 0), 1, MAX_TOKENS)
        weights = self._weight_map()
        if self.weights:  # hashed, so the map is searched only for known terms
            tokens = F.filter(tokens, lambda tok: tok.isin(list(self.weights)))
        total = F.aggregate(tokens, F.lit(0).cast("bigint"),
                            lambda acc, tok: acc + F.coalesce(F.element_at(weights, tok), F.lit(0)).cast("bigint"))
        return total.cast("double") / F.lit(2.0)

    def add_scores(self, df: DataFrame, text: str | Column, guard_blank: bool = True) -> DataFrame:
        """``df`` with sentiment_label and sentiment_score of a text; each text is scored once."""
        z, blank = F.col("__z"), F.col("__blank")
        label = F.when(blank, NEUTRAL).when(z >= 0, POSITIVE).otherwise(NEGATIVE)
        confidence = F.when(blank, 0.0).otherwise(F.round(F.lit(1.0) / (F.lit(1.0) + F.exp(-F.abs(z))), 4))
        return (df.withColumn("__blank", is_blank(text) if guard_blank else F.lit(False))
                .withColumn("__z", F.when(~F.col("__blank"), self.raw_score(text)))
                .withColumns({"sentiment_label": label, "sentiment_score": confidence}).drop("__z", "__blank"))


def score_column(df: DataFrame, text: str, model: LexiconModel, guard_blank: bool = True) -> DataFrame:
    """Append sentiment_label and sentiment_score for the ``text`` column."""
    return model.add_scores(df, text, guard_blank)


def score_texts(texts: DataFrame, model: LexiconModel, text: str = "input_text") -> DataFrame:
    """One row per distinct text with its label and confidence."""
    distinct = texts.select(text).where(F.col(text).isNotNull()).distinct()
    return score_column(distinct, text, model).select(text, "sentiment_label", "sentiment_score")


def enrich_posts(posts: DataFrame, model: LexiconModel) -> DataFrame:
    """Every post with post_type, sentiment_label and sentiment_score; no row dropped."""
    return model.add_scores(posts.withColumn("post_type", post_type("text")), input_text("text", "title"))
