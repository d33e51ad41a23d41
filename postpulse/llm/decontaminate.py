"""Find benchmark items in documents, up to a number of edits."""

from __future__ import annotations

import string
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLANKS = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def plain(text: str) -> str:
    """Lower-case words set off by one blank each; ASCII punctuation counts as blank."""
    return b" ".join(text.lower().encode("utf-8", "replace").translate(_BLANKS).split()).decode("utf-8")


def edit_distance_within(pattern: str, text: str) -> tuple[int, int]:
    """Least edit distance of ``pattern`` to any part of ``text``, and where that part ends.

    Myers' bit-parallel algorithm: one column of the distance table at a time, held as
    two bit vectors of its vertical steps up and down.
    """
    size = len(pattern)
    full, top = (1 << size) - 1, 1 << (size - 1)
    places: dict[str, int] = {}
    for k, c in enumerate(pattern):
        places[c] = places.get(c, 0) | 1 << k
    up, down, distance = full, 0, size
    best, best_end = size, 0
    for end, c in enumerate(text, 1):
        equal = places.get(c, 0) | down
        diagonal = (((equal & up) + up) ^ up) | equal
        right_up = down | (full & ~(diagonal | up))
        right_down = up & diagonal
        if right_up & top:
            distance += 1
        elif right_down & top:
            distance -= 1
            if distance < best:
                best, best_end = distance, end
        right_up = right_up << 1 & full
        up = (right_down << 1 | ~(diagonal | right_up)) & full
        down = right_up & diagonal
    return best, best_end


class ItemMatcher:
    """Search for items whose text occurs with at most ``max_error`` edits per character."""

    def __init__(self, items: list[tuple[int, str]], max_error: float):
        self.items = [(item_id, text, int(len(text) * max_error)) for item_id, text in items if text]
        seeds: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text, budget) in enumerate(self.items):
            cuts = [len(text) * k // (budget + 1) for k in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                seeds.setdefault(text[a:b], []).append((number, a))
        self.seeds = ahocorasick.Automaton()
        for seed, owners in seeds.items():
            self.seeds.add_word(seed, (len(seed), owners))
        self.seeds.make_automaton()

    def matches(self, text: str) -> list[dict]:
        """Items in ``text`` (as ``plain`` gives it) with their least distance."""
        found: dict[int, int] = {}
        tried: set[tuple[int, int]] = set()
        if not self.items:
            return []
        for last, (length, owners) in self.seeds.iter(text):
            for number, offset in owners:
                _, item, budget = self.items[number]
                start = last + 1 - length - offset
                if found.get(number) == 0 or (number, start) in tried:
                    continue
                tried.add((number, start))
                distance, _ = edit_distance_within(item, text[max(0, start - budget):start + len(item) + budget])
                if distance <= min(budget, found.get(number, budget)):
                    found[number] = distance
        return [{"item_id": self.items[n][0], "edits": d} for n, d in sorted(found.items())]


def benchmark_blocks(benchmark: DataFrame, block_chars: int = 2_000_000) -> Iterator[list[tuple[int, str]]]:
    """The items of ``benchmark`` (item_id, text) in blocks of about ``block_chars`` characters."""
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + total // block_chars
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield [(r["item_id"], plain(r["text"])) for r in rows]


def leaks_column(text: Column, items: list[tuple[int, str]], max_error: float = 0.08) -> Column:
    """Items of one block that occur in a text: array of (item_id, edits); null texts hold none."""
    @F.pandas_udf("array<struct<item_id: bigint, edits: int>>")
    def search(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = ItemMatcher(items, max_error)
        for texts in parts:
            yield pd.Series([matcher.matches(plain(t)) for t in texts], dtype=object)

    return search(F.coalesce(text, F.lit("")))


def find_leaks(docs: DataFrame, benchmark: DataFrame, max_error: float = 0.08) -> DataFrame:
    """Pairs of a document and a benchmark item that occurs in it: doc_id, item_id, edits.

    An item occurs if some part of the document's words is within ``max_error`` edits
    per character of the item's.  An item with a budget of k edits is cut into k + 1
    pieces; one of them must occur unchanged, so exact hits of pieces (one pass with an
    Aho-Corasick automaton) lead to all candidates, which Myers' distance then checks.
    Items are taken in blocks of bounded size, each against all documents, so neither
    table is shuffled.  Null and empty texts match nothing, on either side; an item without
    item_id is searched for like any other and gives pairs with a null item_id.  Repeated
    items give one pair, repeated documents one pair each.
    """
    pairs = None
    for items in benchmark_blocks(benchmark):
        found = (docs.select("doc_id", leaks_column(docs["text"], items, max_error).alias("leaks"))
                 .select("doc_id", F.inline("leaks")))
        pairs = found if pairs is None else pairs.union(found)
    return pairs


def drop_leaks(docs: DataFrame, benchmark: DataFrame, max_error: float = 0.08) -> DataFrame:
    """``docs`` without the rows in which a benchmark item occurs (see ``find_leaks``)."""
    for items in benchmark_blocks(benchmark):
        docs = docs.where(F.size(leaks_column(docs["text"], items, max_error)) == 0)
    return docs
