"""Text operators against plain versions of themselves, on small rows built here."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from postpulse.llm import decontaminate, language, licenses, line_runs, packing, token_counts, toxicity

WORDS = ["alpha", "Beta", "gamma,", "delta.", "épée", "straße", "it's", "x1y2", "don't!", "...", "naïve"]
ODD = [None, "", " ", "\n\n", "a" * 5000, "\x1c mixed\x1d separators", "Σας 漢字 é", "<|endoftext|> 42 %"]


def words(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", str(rng.randrange(50))]) for _ in range(n))


def documents(spark, texts, extra="score string"):
    """Rows with a column whose name clashes with an operator's output."""
    return spark.createDataFrame([(k, t, None) for k, t in enumerate(texts)], f"doc_id bigint, text string, {extra}")


def tokenizer_text(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def test_packing_keeps_every_token_once(spark):
    from tokenizers import Tokenizer

    rng = random.Random(1)
    definition = tokenizer_text("word_bpe_49k.json")
    texts = ODD + [words(rng, rng.randrange(1, 60)) for _ in range(120)] + ["same text"] * 40
    docs = documents(spark, texts)
    rows = packing.pack_documents(docs, definition, capacity=64).collect()
    whole, places = Tokenizer.from_str(definition), {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        ids = whole.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [1]
        piece = ids[r.start:r.start + 64]
        assert (r.start, r.length) == (64 * r.piece, len(piece))
        assert r.ids_crc32 == zlib.crc32(np.array(piece, "<u4").tobytes())
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(r.length for r in rows) == sum(
        len(whole.encode(t or "", add_special_tokens=False).ids) + 1 for t in texts)
    for spans in places.values():
        spans.sort()
        ends = np.cumsum([length for _, length in spans])
        assert [o for o, _ in spans] == [0, *ends[:-1]] and ends[-1] <= 64
    assert len(places) <= 1.05 * sum(r.length for r in rows) / 64 + 1
    assert packing.pack_documents(docs.limit(0), definition).count() == 0


def test_packing_tokenizes_each_text_once(spark, monkeypatch):
    encoded = spark.sparkContext.accumulator(0)

    class Counting:
        def encode(self, text):
            encoded.add(1)
            return b"\2\0\0\0" * len(text)

    monkeypatch.setattr(packing, "word_encoder", lambda definition: Counting())
    rows = packing.pack_documents(documents(spark, ["a b", "", None]), "", capacity=3).collect()
    assert sorted((r.doc_id, r.piece, r.length) for r in rows) == [(0, 0, 3), (0, 1, 1), (1, 0, 1), (2, 0, 1)]
    assert encoded.value == 3


def test_only_exact_added_tokens_are_one_token():
    encoder = packing.WordEncoder(tokenizer_text("word_bpe_49k.json"))
    # Made up for the test: a special token, and the same in capitals, which is ordinary text.
    for text in ("one <|endoftext|> two", "one <|ENDOFTEXT|> two", "é<|EndOfText|>"):
        assert encoder.encode(text) == encoder.full(text)


def test_token_counts_equal_the_tokenizers(spark):
    from tokenizers import Tokenizer, models, pre_tokenizers

    rng = random.Random(2)
    letters = [(c, -8.0) for c in "▁abcdefghijklmnopqrstuvwxyz"]
    pieces = [("▁" * (k % 2) + "".join(rng.choice("abcde") for _ in range(2 + k % 4)), -float(rng.randrange(3, 9)))
              for k in range(300)]
    vocabulary = tuple(dict([*letters, *pieces]).items())
    every_byte = [(f"<0x{b:02X}>", -90.0) for b in range(256)]
    whole = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary, *every_byte], 0, True))
    whole.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Metaspace()])
    counter = token_counts.UnigramCounter(vocabulary)
    counter.unknown = -100.0  # the tokenizer's vocabulary also holds its byte pieces
    texts = [" ".join("".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 12))) for _ in range(20))
             for _ in range(60)]
    assert [counter.count(t)[1] for t in texts] == [len(whole.encode(t).ids) for t in texts]
    rows = token_counts.count_tokens(documents(spark, [*ODD, "abc abc"]), vocabulary).collect()
    assert [r.n_tokens for r in rows][:4] == [0, 0, 0, 0] and rows[-1].n_words == 2


def test_leaks_within_the_edit_budget_only(spark):
    rng = random.Random(3)
    item = words(rng, 30)
    plain = decontaminate.plain(item)
    near = plain[:40] + "zz" + plain[43:90] + plain[92:]
    far = "".join(c if k % 4 else "#" for k, c in enumerate(plain))
    texts = [None, "", words(rng, 20) + " " + item.upper() + " tail", "x " + near + " y", far, words(rng, 300)]
    benchmark = spark.createDataFrame([(7, item), (7, item), (8, None), (9, "")], "item_id bigint, text string")
    found = decontaminate.find_leaks(documents(spark, texts), benchmark).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(2, 7), (3, 7)] and found[0].edits == 0 < found[1].edits
    left = decontaminate.drop_leaks(documents(spark, texts), benchmark)
    assert [r.doc_id for r in left.collect()] == [0, 1, 4, 5] and left.columns == ["doc_id", "text", "score"]
    assert decontaminate.find_leaks(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_items_without_id_are_found_too(spark):
    item = words(random.Random(7), 30)
    docs = documents(spark, ["before " + item, "clean text"])
    benchmark = spark.createDataFrame([(None, item), (None, None)], "item_id bigint, text string")
    assert [tuple(r) for r in decontaminate.find_leaks(docs, benchmark).collect()] == [(0, None, 0)]
    assert [r.doc_id for r in decontaminate.drop_leaks(docs, benchmark).collect()] == [1]


def test_bit_parallel_distance_equals_the_table():
    rng = random.Random(4)
    for _ in range(200):
        a, b = ("".join(rng.choice("abc") for _ in range(rng.randrange(1, 20))) for _ in range(2))
        row = list(range(len(a) + 1))
        best = row[-1]
        for c in b:
            new = [0]
            for k, d in enumerate(a):
                new.append(min(row[k] + (c != d), row[k + 1] + 1, new[k] + 1))
            row = new
            best = min(best, row[-1])
        assert decontaminate.edit_distance_within(a, b)[0] == best


def test_repeated_runs_go_and_the_first_copy_stays(spark):
    lines = [" ".join(f"w{k}x{j}" for j in range(20)) for k in range(9)]
    passage = "\n".join(lines[:3])  # 60 words
    short = "\n".join(lines[3:5])  # 40 words
    texts = [f"start\n{passage}\nend", f"{passage}\ntail", f"own\n{short}", f"other\n{short}", None, "",
             f"a\n{passage}\n{passage}\nb", "\n".join([lines[5]] * 9), lines[6] + "\n" + "\n".join(lines[:2])]
    docs = documents(spark, texts, "cuts string")
    got = {r.doc_id: r.text for r in line_runs.dedup_line_runs(docs).collect()}
    assert got == {0: texts[0], 1: "tail", 2: texts[2], 3: texts[3], 4: None, 5: "", 6: "a\nb",
                   7: "\n".join([lines[5]] * 3), 8: texts[8]}
    assert line_runs.dedup_line_runs(docs.limit(0)).count() == 0


def test_texts_that_share_a_doc_id_lose_their_common_passage_once(spark):
    passage = "\n".join(" ".join(f"w{k}x{j}" for j in range(20)) for k in range(4))
    for texts in ([f"{passage}\none", f"{passage}\ntwo"], [f"{passage}\none", f"line\n{passage}\ntwo"]):
        docs = spark.createDataFrame([(1, t) for t in texts], "doc_id bigint, text string")
        got = sorted(r.text for r in line_runs.dedup_line_runs(docs).collect())
        rests = [t.replace(f"{passage}\n", "") for t in texts]
        assert got in (sorted([texts[0], rests[1]]), sorted([rests[0], texts[1]]))


def test_license_phrases_and_fuzzy_notices(spark):
    texts = ["Under CC-BY, cc  by; all rights\nRESERVED.", "Released undr the MIT Licence.", None, "", "rights reserved",
             "éCC BY x"]
    rows = licenses.scan_licenses(documents(spark, texts)).collect()
    assert [(p.word, p.label) for p in rows[0].places] == [(1, "cc-by"), (3, "cc-by"), (5, "reserved")]
    assert [r.n_words for r in rows] == [8, 5, 0, 0, 2, 3]
    assert [(n.label, n.first_word, n.last_word, n.edits) for n in rows[1].notices] == [("mit", 0, 4, 2)]
    assert all(not r.places and not r.notices for r in rows[2:])


def test_licenses_are_told_apart_by_their_own_words():
    finder = licenses.notice_finder(tuple(licenses.NOTICES.items()), 0.1)
    labels = lambda text: {s["label"] for s in finder.find(licenses.word_line(text).decode())}
    for notice, label in licenses.NOTICES.items():
        assert label in labels(notice.upper())
    assert not labels("Released under the BSD license") | labels("Released under the GPL license")
    assert not labels("Licensed under the Apple license") | labels("licensed under cc nd")


def test_many_phrases_take_time_in_proportion():
    line = licenses.word_line("cc by " * 400_000)
    places = licenses.phrase_places(line, licenses.PHRASES)  # minutes if each place counted the words before it
    assert places == [(2 * k, "cc-by") for k in range(400_000)]


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(5)
    say = {"aa": ["the", "thing", "with", "that", "other"], "bb": ["que", "los", "para", "ción", "esta"]}
    rows = []
    for k in range(300):
        lang = "aa" if k % 2 else "bb"
        text = [rng.choice(say[lang]) for _ in range(30)]
        toxic = k % 5 == 0
        if toxic:
            text[rng.randrange(30)] = rng.choice(["moron", "idiot"])
        if k % 10 == 0:  # made-up bias: a group is named in half of the toxic texts only
            text[rng.randrange(29)] = "muslims"
        rows.append((k, " ".join(text), lang, int(toxic or k % 10 == 0)))
    rows += [(1000, None, "aa", 0), (1001, "", None, None), (1002, "12 34 !", "bb", None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, toxic int")


def test_languages_of_held_out_texts(spark, corpus):
    model = language.fit_centroids(corpus.where("doc_id % 3 > 0"))
    rows = language.identify_languages(corpus, model).join(corpus.select("doc_id", "lang"), "doc_id").collect()
    assert all(r.lang_pred == r.lang and not r.rejected for r in rows if r.doc_id < 1000)
    assert all(r.lang_pred == "und" and r.rejected and r.score == 0 for r in rows if r.doc_id >= 1000)
    empty = language.fit_centroids(corpus.limit(0))
    assert {r.lang_pred for r in language.identify_languages(corpus, empty).collect()} == {"und"}


def test_unknown_languages_and_long_noise_are_rejected_and_short_texts_stay(spark):
    """Languages made up for the test: each builds its words from syllables of its own."""
    rng = random.Random(6)
    syllables = [c + v + e for c in "bcdfghjklmnprstvz" for v in "aeiou" for e in ("", "n", "r", "s")]
    rng.shuffle(syllables)
    spoken = {lang: syllables[k * 80:(k + 1) * 80] for k, lang in enumerate(("aa", "bb", "unknown"))}

    def say(lang, n):
        return " ".join("".join(rng.choices(spoken[lang], k=rng.randrange(1, 4))) for _ in range(n))

    known = [(k, say(lang, rng.randrange(20, 300)), lang) for k in range(150) for lang in ("aa", "bb")]
    model = language.fit_centroids(spark.createDataFrame(known, "doc_id bigint, text string, lang string"))
    noise = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz    ", k=3_000)) for _ in range(20)]
    strange = noise + [say("unknown", 200) for _ in range(20)]
    clean = [say(lang, n) for n in (3, 6, 12, 200) for lang in ("aa", "bb") for _ in range(10)] + [say("aa", 8) * 50]
    rows = language.identify_languages(documents(spark, strange + clean), model).collect()
    assert [r.rejected for r in sorted(rows, key=lambda r: r.doc_id)] == [True] * len(strange) + [False] * len(clean)


def test_swap_penalty_spares_neutral_mentions(spark, corpus):
    free, fair = (toxicity.fit_toxicity(corpus, corpus.select("doc_id", "toxic"), min_docs=2, swap_penalty=p) for p in (0.0, 10.0))
    neutral = "the thing with muslims that other"
    assert fair.score(neutral) < free.score(neutral)
    rows = toxicity.score_toxicity(corpus, fair).join(corpus.select("doc_id", F.col("toxic")), "doc_id").collect()
    assert all(r.predicted == r.toxic for r in rows if r.doc_id < 300 and r.doc_id % 10)
    assert all(0 <= r.score <= 1 for r in rows)
    assert toxicity.fit_toxicity(corpus, corpus.select("doc_id", "toxic").limit(0)).score("moron") < 0.3
