"""Token counts of a unigram tokenizer, without making the tokens."""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_START = "▁"
# What the best piece of an unknown character scores below the least score of the vocabulary.
UNKNOWN_PENALTY = 10.0
KEPT_WORDS, KEPT_LENGTH = 1_000_000, 40


def read_vocabulary(path: str) -> tuple[tuple[str, float], ...]:
    """(piece, score) of a sentencepiece file, without control, unknown and byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return tuple((model.id_to_piece(k), model.get_score(k)) for k in range(model.get_piece_size())
                 if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k) or model.is_unused(k)))


class UnigramCounter:
    """How many pieces the best segmentation of a text has.

    White space ends a word, and each word is segmented by itself with a mark before
    it.  A character that no piece covers counts as its UTF-8 bytes (byte fallback).
    """

    def __init__(self, vocabulary: tuple[tuple[str, float], ...]):
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min((score for _, score in vocabulary), default=0.0) - UNKNOWN_PENALTY
        self.known: dict[str, int] = {}

    def segment(self, word: str) -> tuple[float, int]:
        """(score, pieces) of the best segmentation of ``word``.

        The automaton lists the pieces that end at each place, longest first.  Only a
        strictly better score replaces an earlier one, so of equal segmentations the
        one whose last piece is longest wins, as in the tokenizer.
        """
        scores, counts = [0.0], [0]
        matches = self.pieces.iter(word) if len(self.pieces) else iter(())
        last, match = next(matches, (-1, None))
        for end, character in enumerate(word):
            best, count, length = float("-inf"), 0, 0
            while last == end:
                length, score = match
                score += scores[end + 1 - length]
                if score > best:
                    best, count = score, counts[end + 1 - length] + 1
                last, match = next(matches, (-1, None))
            if length != 1 and scores[end] + self.unknown > best:
                best = scores[end] + self.unknown
                count = counts[end] + len(character.encode("utf-8", "surrogatepass"))
            scores.append(best)
            counts.append(count)
        return scores[-1], counts[-1]

    def _new(self, word: str) -> int:
        count = self.segment(WORD_START + word)[1]
        if len(word) <= KEPT_LENGTH and len(self.known) < KEPT_WORDS:
            self.known[word] = count
        return count

    def count(self, text: str) -> tuple[int, int]:
        """(words, tokens) of a text."""
        words = text.split()
        counts = list(map(self.known.get, words))
        if None in counts:
            counts = [self.known.get(w) or self._new(w) if c is None else c for w, c in zip(words, counts)]
        return len(words), sum(counts)


@lru_cache(maxsize=2)
def unigram_counter(vocabulary: tuple[tuple[str, float], ...]) -> UnigramCounter:
    """One counter per Python worker and vocabulary, so that its words last over tasks."""
    return UnigramCounter(vocabulary)


def token_count_column(text: Column, vocabulary: tuple[tuple[str, float], ...]) -> Column:
    """Words and tokens of a text: struct of n_words and n_tokens; null counts as empty."""
    @F.pandas_udf("n_words bigint, n_tokens bigint")
    def count(texts: pd.Series) -> pd.DataFrame:
        counter = unigram_counter(vocabulary)
        return pd.DataFrame([counter.count(t) for t in texts], columns=["n_words", "n_tokens"], dtype="int64")

    return count(F.coalesce(text, F.lit("")))


def count_tokens(docs: DataFrame, vocabulary: tuple[tuple[str, float], ...]) -> DataFrame:
    """doc_id, n_words and n_tokens of every row of ``docs`` (doc_id, text).

    Null and empty texts have no tokens; repeated rows are counted each.
    """
    return docs.select("doc_id", token_count_column(docs["text"], vocabulary).alias("n")).select("doc_id", "n.*")
