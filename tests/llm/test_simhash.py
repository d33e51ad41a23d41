"""SimHash groups against a direct count of bits and all pairs."""

import random

import numpy as np
import xxhash

from postpulse.llm.components import connected_components
from postpulse.llm.simhash import fingerprint, simhash_groups, tree_groups


def plain_fingerprint(text):
    words = text.lower().split() if text else []
    shingles = [" ".join(words[k:k + 3]) for k in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius):
    root = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius:
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    return root


def test_fingerprint_counts_every_shingle():
    rng = random.Random(1)
    for n in (0, 1, 2, 3, 4, 50, 400):
        text = " ".join(rng.choice(["a", "B", "cc", "dé"]) for _ in range(n))
        assert fingerprint(text) == plain_fingerprint(text)


def test_trees_find_the_same_groups_as_all_pairs():
    rng = random.Random(2)
    prints = [rng.getrandbits(64) for _ in range(40)]
    prints += [p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for p in prints for _ in range(3)]
    prints = list(dict.fromkeys(prints))
    got = tree_groups(np.array(prints, np.uint64), np.ones(len(prints), bool), 2)
    want = plain_groups(prints, 2)
    assert len(set(zip(got.tolist(), want))) == len(set(want)) == len(set(got.tolist()))


def test_components_of_chains_stars_and_loops(spark):
    chain = [(k, k + 1) for k in range(100, 140)]
    star = [(7, k) for k in range(200, 260)]
    edges = spark.createDataFrame([*chain, *star, (5, 5), (None, 3), (100, 101)], "src bigint, dst bigint")
    rows = connected_components(edges).collect()
    assert len(rows) == len({r.node for r in rows}) == 41 + 61
    assert len({r.root for r in rows if 100 <= r.node <= 140}) == 1
    assert len({r.root for r in rows}) == 2
    assert connected_components(edges.limit(0)).count() == 0


def test_groups_match_all_pairs_for_any_tree_size(spark):
    rng = random.Random(3)
    vocabulary = [f"w{k}" for k in range(300)]
    base = [" ".join(rng.choice(vocabulary) for _ in range(400)) for _ in range(12)]
    texts = [None, "", "One", "one", "two words", *base, *base[:3]]
    for text in base:
        for _ in range(4):
            words = text.split()
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    rows = [(k, t, "x") for k, t in enumerate(texts)] + [(5, texts[5], "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, component_id string")
    root = plain_groups([plain_fingerprint(t) for t in texts], 2)
    smallest = {r: min(k for k, s in enumerate(root) if s == r) for r in root}
    for size in (8_192, 3):
        got = simhash_groups(docs, tree_size=size).collect()
        assert len(got) == len(rows)
        for r in got:
            assert r.fingerprint == f"{plain_fingerprint(texts[r.doc_id]):016x}"
            assert r.component_id == smallest[root[r.doc_id]]
    assert simhash_groups(docs.limit(0)).count() == 0
