"""Pack tokenized documents into sequences of one length by fitted length patterns."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postpulse.llm.shared import staged

# Bytes of words and ids that a Python worker keeps, what a kept word takes besides
# them, and the longest such word.
KEPT_BYTES, KEPT_EXTRA, KEPT_LENGTH = 24 << 20, 140, 40
# A word of Latin letters, perhaps with a run of closing marks; and the same in
# lower-case Latin-1 bytes.
SIMPLE_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
SIMPLE_BYTES = re.compile(rb"([a-z\xdf-\xf6\xf8-\xff]+)([!-&(-/:-@\[-`{-~]*)")
# Characters at which Python ends a word and tokenizers do not.
SEPARATORS = "\x1c\x1d\x1e\x1f"
_LATIN = bytes(range(256)).decode("latin-1")
# Latin-1 bytes in lower case, with a blank for all white space.
LOWER = "".join(" " if c.isspace() and c not in SEPARATORS else c.lower() for c in _LATIN).encode("latin-1")
# The kind of each byte: blank, letter or digit (a), full stop or comma (,) and other marks (.).
KINDS = "".join(" " if c.isspace() and c not in SEPARATORS else "a" if c.isalnum() else "," if c in ".,"
                else "." for c in _LATIN).encode("latin-1")


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level BPE writes for each byte that is not printable Latin-1."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = (b for b in range(256) if b not in printable)
    return {b: chr(256 + k) for k, b in enumerate(rest)}


class WordEncoder(dict):
    """Token ids of whole texts, remembered word by word: a dict from parts of a text to ids.

    For tokenizers that lower-case, drop white space and encode each word's bytes by
    itself (BPE with word ends).  The result is the tokenizer's own for any text.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        # What added tokens such as <|endoftext|> begin with, up to their first letter.
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.openings = {re.match(r"[\W\d_]*", token.content)[0] for token in added}
        self.id_bytes = [k.to_bytes(4, "little") for k in range(self.tokenizer.get_vocab_size())]
        self.room = KEPT_BYTES

    def full(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _letters(self, word: str) -> bytes:
        """Ids of a word of lower-case Latin letters."""
        if not word.isascii():
            word = word.encode("utf-8").decode("latin-1").translate(self.letters)
        return b"".join([self.id_bytes[t.id] for t in self.model.tokenize(word)])

    def __missing__(self, word: str | bytes) -> bytes:
        """Ids of a new part of a text; a word and the marks after it are remembered apart."""
        latin = isinstance(word, bytes)
        simple = (SIMPLE_BYTES if latin else SIMPLE_WORD).fullmatch(word)
        if simple is None:
            ids = self.full(word.decode("latin-1") if latin else word)
        else:
            letters, marks = simple.groups()
            if marks:
                return self[letters] + self[marks]
            ids = self._letters(word.decode("latin-1") if latin else word.lower())
        if len(word) <= KEPT_LENGTH and self.room > 0:
            self[word] = ids
            self.room -= len(word) + len(ids) + KEPT_EXTRA
        return ids

    def _words(self, text: str) -> list[str] | list[bytes]:
        """Parts of a text that the tokenizer encodes each by itself.

        Latin-1 texts give lower-case bytes, where a full stop or comma after a word is a
        part of its own unless other marks stand before it: fewer words to remember.
        """
        try:
            raw = text.encode("latin-1") + b" "
        except UnicodeEncodeError:
            return text.split()
        kinds, raw = raw.translate(KINDS), raw.translate(LOWER)
        if b",, " not in kinds and b"., " not in kinds:
            raw = raw.replace(b". ", b" . ").replace(b", ", b" , ")
        return raw.split(b" ")

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if any(c in text for c in SEPARATORS) or any(opening in text for opening in self.openings):
            return self.full(text)
        return b"".join(map(self.__getitem__, self._words(text)))


@lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder per Python worker and tokenizer, so that its words last over tasks."""
    return WordEncoder(definition)


def pieces_column(text: Column, definition: str, capacity: int, end_id: int) -> Column:
    """Pieces of at most ``capacity`` ids of a text and its end id: array of (length, ids_crc32)."""
    end = np.array([end_id], dtype="<u4").tobytes()

    @F.pandas_udf("array<struct<length: int, ids_crc32: bigint>>")
    def cut(texts: pd.Series) -> pd.Series:
        encoder, pieces = word_encoder(definition), []
        for text in texts:
            ids = encoder.encode(text) + end
            parts = [ids[at:at + 4 * capacity] for at in range(0, len(ids), 4 * capacity)]
            pieces.append([{"length": len(p) // 4, "ids_crc32": crc32(p)} for p in parts])
        return pd.Series(pieces, dtype=object)

    return cut(F.coalesce(text, F.lit("")))


@dataclass(frozen=True)
class Plan:
    """Where the pieces of each length go, by their rank within the length.

    Sorted by (length, first rank).  ``each`` pieces of the length stand side by side
    from ``offset`` on, in every sequence from ``sequence`` on.
    """

    length: np.ndarray
    rank: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    each: np.ndarray
    sequences: int


def few_document_patterns(counts: np.ndarray, splits: int = 12, waste: float = 0.002) -> list[tuple[int, ...]]:
    """Patterns of up to four lengths that fill a sequence but for a share of ``waste``.

    ``counts[n]`` is how many pieces have length n; its last index is the capacity.
    Each length is completed by one, two or three others, at several ratios.
    """
    capacity = len(counts) - 1
    present = np.where(counts > 0, np.arange(capacity + 1), 0)
    below = np.maximum.accumulate(present)
    patterns = set()
    for first in np.flatnonzero(counts):
        room = capacity - first
        for k in range(splits + 1):
            second = below[room * k // splits] if k else 0
            for third in {below[room - second], below[(room - second) // 2]}:
                fourth = below[room - second - third]
                pattern = tuple(sorted((int(n) for n in (first, second, third, fourth) if n), reverse=True))
                if sum(pattern) >= capacity * (1 - waste):
                    patterns.add(pattern)
    return sorted(patterns, reverse=True)


def fit_repeats(patterns: list[tuple[int, ...]], counts: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Non-negative least squares: repeats of each pattern that come closest to ``counts``.

    Accelerated projected gradient on the sparse table of lengths by patterns.
    """
    owner = np.repeat(np.arange(len(patterns)), [len(p) for p in patterns])
    length = np.array([n for p in patterns for n in p], dtype=np.int64)
    used = lambda x: np.bincount(length, x[owner], len(counts))
    step_back = lambda r: np.bincount(owner, r[length], len(patterns))
    probe = np.ones(len(patterns))
    for _ in range(20):
        probe = step_back(used(probe))
        scale = np.linalg.norm(probe)
        probe /= scale
    repeats = ahead = np.zeros(len(patterns))
    pace = 1.0
    for _ in range(rounds):
        new = np.maximum(0, ahead - step_back(used(ahead) - counts) / (1.01 * scale))
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead, repeats, pace = new + (pace - 1) / faster * (new - repeats), new, faster
    return repeats


def plan_packing(counts: np.ndarray) -> Plan:
    """Sequences for ``counts[n]`` pieces of each length n up to the capacity, the last index.

    Fitted patterns are taken as often as their rounded repeats and the pieces left
    allow.  The rest is packed best fit: the longest piece left, then again and again
    the longest that still fits; a pattern found so is repeated while its pieces last,
    so there are no more steps than lengths.
    """
    left, capacity = counts.astype(np.int64).copy(), len(counts) - 1
    next_rank, sequence = np.zeros(capacity + 1, dtype=np.int64), 0
    rows: list[tuple[int, int, int, int, int]] = []

    def place(pattern: dict[int, int], repeats: int) -> None:
        nonlocal sequence
        offset = 0
        for length, each in pattern.items():
            rows.append((length, next_rank[length], sequence, offset, each))
            next_rank[length] += repeats * each
            left[length] -= repeats * each
            offset += length * each
        sequence += repeats

    patterns = few_document_patterns(counts)
    if patterns:
        repeats = np.floor(fit_repeats(patterns, counts) + 0.5).astype(np.int64)
        for k in np.argsort(-repeats, kind="stable"):
            if repeats[k] == 0:
                break
            pattern = {n: patterns[k].count(n) for n in patterns[k]}
            possible = min(int(repeats[k]), *(int(left[n]) // each for n, each in pattern.items()))
            if possible > 0:
                place(pattern, possible)
    while left.any():
        pattern, room = {}, capacity
        while room:
            fitting = np.flatnonzero(left[:room + 1])
            fitting = fitting[~np.isin(fitting, list(pattern))] if pattern else fitting
            if not len(fitting):
                break
            length = int(fitting[-1])
            pattern[length] = min(int(left[length]), room // length)
            room -= length * pattern[length]
        place(pattern, min(int(left[n]) // each for n, each in pattern.items()))
    columns = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5).T
    return Plan(*columns, sequences=sequence)


def pack_documents(docs: DataFrame, definition: str, capacity: int = 4096, end_id: int = 1,
                   spread: int = 128) -> DataFrame:
    """Pack all ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    ``definition`` is the JSON text of a tokenizer file.  A document is its ids and
    ``end_id``; only longer ones are cut, into full pieces and a last shorter one.
    Returns one row per piece: doc_id, piece, start, length, ids_crc32, sequence_id
    and offset.  Null and empty texts are the end id alone; repeated rows are packed
    each; an empty table gives no rows.

    The driver sees only how many pieces have each length.  Pieces get their rank
    within a length in ``spread`` parts, so a very common length is not one task's.
    """
    cut = docs.select("doc_id", pieces_column(docs["text"], definition, capacity, end_id).alias("p"))
    # Each text has a piece, so the outer form gives the same rows; before the other one Spark
    # filters out empty arrays, and tokenizes every text a second time for that.
    pieces = staged(
        cut.select("doc_id", F.posexplode_outer("p").alias("piece", "p"))
        .select("doc_id", "piece", (F.col("piece").cast("bigint") * capacity).alias("start"),
                F.col("p.length").cast("bigint").alias("length"), "p.ids_crc32")
        .withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(spread)).cast("int")),
        "packing-pieces")
    sizes = pieces.groupBy("length", "part").count()
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect():
        counts[row["length"]] = row["n"]
    plan = plan_packing(counts)

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = staged(sizes.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0))
                                 .alias("before")), "packing-ranks")
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (pieces.withColumn("nth", F.row_number().over(within) - 1).join(firsts, ["length", "part"])
              .withColumn("rank", F.col("nth") + F.col("before")))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def placed(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        far = 1 << 40
        row = np.searchsorted(plan.length * far + plan.rank, length * far + rank, side="right") - 1
        nth = rank.to_numpy() - plan.rank[row]
        return pd.DataFrame({"sequence_id": plan.sequence[row] + nth // plan.each[row],
                             "offset": plan.offset[row] + nth % plan.each[row] * length.to_numpy()})

    return (ranked.withColumn("place", placed("length", "rank"))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset"))
