"""License phrases and short license notices in texts, small changes allowed."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Phrases that count wherever their words stand consecutively.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
# Short notices that are also found with a few characters changed.
NOTICES = {
    "licensed under the apache license": "apache",
    "redistribution and use in source and binary forms": "bsd",
    "licensed under a creative commons attribution": "cc-by",
    "licensed under cc by": "cc-by",
    "dedicated to the public domain": "cc0",
    "licensed under the gnu general public license": "gpl",
    "under the gnu lesser general public license": "lgpl",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "subject to the terms of the mozilla public license": "mpl",
    "all rights reserved": "reserved",
}
# The words that tell a notice's license from others; they must stand in it unchanged.
IDENTIFYING = {
    "apache": "apache", "bsd": "source and binary", "cc0": "public domain", "gpl": "general public", "lgpl": "lesser",
    "mit": "mit", "mpl": "mozilla", "reserved": "reserved",
}
# Lower-case letters, digits and bytes over 0x7F stay; other bytes end a word.
_WORDS = bytes(b | 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
               for b in range(256))


def word_line(text: str) -> bytes:
    """The words of a text, lower-case, with one blank before and after each."""
    return b" " + b"".join(w + b" " for w in text.encode("utf-8", "surrogatepass").translate(_WORDS).split())


def blanks(line: str | bytes) -> np.ndarray:
    """Where the blanks of a line stand, ascending: how many lie before a place is the number of its word."""
    codes = np.frombuffer(line, np.uint8) if isinstance(line, bytes) else np.frombuffer(
        line.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.flatnonzero(codes == 32)


class NoticeFinder:
    """Notices within a number of edits, ``max_error`` per character, outside their identifying words."""

    def __init__(self, notices: dict[str, str], max_error: float):
        self.notices, self.seeds = [], ahocorasick.Automaton()
        seeds: dict[str, list[tuple[int, int]]] = {}
        for number, (notice, label) in enumerate(notices.items()):
            budget = int(len(notice) * max_error)
            pattern = regex.compile(f"(?b)(?:{regex.escape(notice, literal_spaces=True)}){{e<={budget}}}")
            own = next((w for w in ("cc by", "attribution", IDENTIFYING.get(label)) if w and w in notice), notice.split()[0])
            self.notices.append((notice, label, budget, pattern, own))
            cuts = [len(notice) * k // (budget + 1) for k in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                seeds.setdefault(notice[a:b], []).append((number, a))
        for seed, owners in seeds.items():
            self.seeds.add_word(seed, (len(seed), owners))
        self.seeds.make_automaton()

    def find(self, line: str) -> list[dict]:
        """Spans of notices in ``line`` (blank-separated words): label, begin, end, edits, similarity.

        With k edits allowed, one of a notice's k + 1 pieces must occur unchanged; the
        fuzzy expression runs only around such places.
        """
        spans: dict[tuple[int, int], dict] = {}
        reached: dict[int, int] = {}
        for last, (length, owners) in self.seeds.iter(line):
            for number, offset in owners:
                notice, label, budget, pattern, own = self.notices[number]
                start = last + 1 - length - offset
                if start + budget < reached.get(number, 0):
                    continue
                low = max(0, start - budget)
                hit = pattern.search(line, low, min(len(line), start + len(notice) + budget))
                if hit is None or f" {own} " not in line[max(0, hit.start() - 1):hit.end() + 1]:
                    continue
                edits = sum(hit.fuzzy_counts)
                reached[number] = hit.end()
                spans[number, hit.start()] = {"label": label, "begin": hit.start(), "end": hit.end(), "edits": edits,
                                              "similarity": 1 - edits / len(notice)}
        return sorted(spans.values(), key=lambda s: (s["begin"], s["label"], s["end"]))


def phrase_places(line: bytes, phrases: dict[str, str]) -> list[tuple[int, str]]:
    """(word number, label) of every place where a phrase's words stand consecutively."""
    places, before = [], None
    for phrase, label in phrases.items():
        wanted = f" {phrase} ".encode()
        at = line.find(wanted)
        while at >= 0:
            before = blanks(line) if before is None else before
            places.append((int(np.searchsorted(before, at)), label))
            at = line.find(wanted, at + 1)
    return sorted(places)


@lru_cache(maxsize=4)
def notice_finder(notices: tuple[tuple[str, str], ...], max_error: float) -> NoticeFinder:
    return NoticeFinder(dict(notices), max_error)


def licenses_column(text: Column, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                    max_error: float = 0.1) -> Column:
    """Phrases and notices of a text, as a struct.

    n_words; ``places``: (word, label) of each phrase; ``notices``: (label, first_word,
    last_word, edits, similarity) of each notice.  Null counts as empty.
    """
    known = tuple(notices.items())

    @F.pandas_udf("n_words bigint, places array<struct<word: bigint, label: string>>, notices array<struct<"
                  "label: string, first_word: bigint, last_word: bigint, edits: int, similarity: double>>")
    def scan(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        finder = notice_finder(known, max_error)
        for texts in parts:
            rows = []
            for text in texts:
                line = word_line(text)
                written = line.decode("utf-8", "surrogatepass")
                found = finder.find(written)
                before = blanks(written) if found else None
                word = lambda at: int(np.searchsorted(before, at)) - 1
                spans = [{"label": s["label"], "first_word": word(s["begin"] + 1), "last_word": word(s["end"] - 1),
                          "edits": s["edits"], "similarity": s["similarity"]} for s in found]
                places = [{"word": w, "label": label} for w, label in phrase_places(line, phrases)]
                rows.append((line.count(b" ") - 1, places, spans))
            yield pd.DataFrame(rows, columns=["n_words", "places", "notices"])

    return scan(F.coalesce(text, F.lit("")))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                  max_error: float = 0.1) -> DataFrame:
    """doc_id, n_words, places and notices of every row of ``docs`` (see ``licenses_column``)."""
    return docs.select("doc_id", licenses_column(docs["text"], phrases, notices, max_error).alias("s")).select(
        "doc_id", "s.*")
