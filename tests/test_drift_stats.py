"""Drift statistics against direct NumPy calculations on raw samples."""

import math
from datetime import datetime, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from postpulse.functions import stats
from postpulse.operators import drift as D
from postpulse.plans import drift as plans
from postpulse.schemas import POST_HISTORY


def _ecdf(sample, xs):
    s = np.sort(np.asarray(sample, dtype=float))
    return np.searchsorted(s, xs, side="right") / len(s)


def _brute(base, cur):
    xs = np.union1d(base, cur)
    fb, fc = _ecdf(base, xs), _ecdf(cur, xs)
    ks = float(np.max(np.abs(fb - fc)))
    w = float(np.sum(np.abs(fb - fc)[:-1] * np.diff(xs)))
    vb, cb = np.unique(base, return_counts=True)
    vc, cc = np.unique(cur, return_counts=True)
    p = dict(zip(vb, cb / len(base)))
    q = dict(zip(vc, cc / len(cur)))
    js = 0.0
    for x in xs:
        pp, qq = p.get(x, 0.0), q.get(x, 0.0)
        m = (pp + qq) / 2
        js += 0.5 * (pp * math.log(pp / m) if pp else 0.0) + 0.5 * (qq * math.log(qq / m) if qq else 0.0)
    chi = None
    if set(vc) <= set(vb):
        chi = sum(((q.get(x, 0.0) * len(cur)) - p[x] * len(cur)) ** 2 / (p[x] * len(cur)) for x in vb)
    return ks, w, math.sqrt(js), chi, float(np.std(base))


def _samples(spark, base, batches):
    rows = [(-1, "score", float(v)) for v in base]
    for b, vals in batches.items():
        rows += [(b, "score", float(v)) for v in vals]
    return spark.createDataFrame(rows, "batch_id long, feature string, value double")


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_statistics_match_numpy(spark, seed):
    rng = np.random.default_rng(seed)
    base = rng.integers(0, 30, 300)
    batches = {10: rng.integers(0, 30, 80), 11: rng.integers(5, 40, 60), 12: rng.integers(0, 3, 40),
               13: np.array([7, 7, 7])}
    tests = {r.batch_id: r for r in D.drift_tests(D.drift_profile(_samples(spark, base, batches))).collect()}
    for b, cur in batches.items():
        ks, w, js, chi, sd = _brute(base, cur)
        t = tests[b]
        assert t.ks_statistic == pytest.approx(ks, abs=1e-12)
        assert t.wasserstein == pytest.approx(w, rel=1e-9)
        assert t.wasserstein_normed == pytest.approx(w / max(sd, 0.001), rel=1e-9)
        assert t.js_distance == pytest.approx(js, abs=1e-9)
        if chi is None:
            assert t.chi_statistic is None and t.chi_p == 0.0
        else:
            assert t.chi_statistic == pytest.approx(chi, rel=1e-9)
        assert t.k == len(np.union1d(base, cur))


def test_ks_pvalue_reference_points():
    assert stats.ks_exact_pvalue(1900, 100, 100) == pytest.approx(0.0539, abs=5e-5)
    assert stats.ks_exact_pvalue(2000, 100, 100) == pytest.approx(0.0364, abs=5e-5)
    # D = 1 with 3 and 2 values: 2 of the C(5, 2) = 10 orderings.
    assert stats.ks_exact_pvalue(6, 3, 2) == pytest.approx(0.2)


def test_ks_exact_pvalue_matches_enumeration():
    from itertools import combinations
    n, m = 5, 4
    total, counts = 0, {}
    for picks in combinations(range(n + m), n):
        i = j = 0
        worst = 0
        chosen = set(picks)
        for pos in range(n + m):
            if pos in chosen:
                i += 1
            else:
                j += 1
            worst = max(worst, abs(i * m - j * n))
        counts[worst] = counts.get(worst, 0) + 1
        total += 1
    for h in sorted(counts):
        tail = sum(c for g, c in counts.items() if g >= h) / total
        assert stats.ks_exact_pvalue(h, n, m) == pytest.approx(tail, abs=1e-12)


def test_chi2_and_normal_tails():
    assert stats.chi2_sf(3.841458820694124, 1) == pytest.approx(0.05, abs=1e-9)
    assert stats.chi2_sf(11.070497693516351, 5) == pytest.approx(0.05, abs=1e-9)
    assert stats.normal_two_sided(1.959963984540054) == pytest.approx(0.05, abs=1e-12)
    assert stats.kolmogorov_sf(1.3580986393225505) == pytest.approx(0.05, abs=1e-6)


def test_sample_does_not_drift_from_itself(spark):
    rng = np.random.default_rng(7)
    base = rng.integers(0, 50, 400)
    tests = D.feature_drift(D.drift_tests(D.drift_profile(_samples(spark, base, {1: base})), only_chosen=True)).collect()
    assert [t.drifted for t in tests] == [False]


def test_planted_shift_is_found(spark):
    rng = np.random.default_rng(8)
    base = rng.integers(0, 50, 400)
    tests = D.feature_drift(D.drift_tests(D.drift_profile(_samples(spark, base, {1: base + 100})), only_chosen=True)).collect()
    assert tests[0].test == "ks" and tests[0].drifted


def test_z_test_on_two_values(spark):
    base = [0] * 50 + [1] * 50
    cur = [0] * 10 + [1] * 40
    t = D.drift_tests(D.drift_profile(_samples(spark, base, {1: cur}))).collect()[0]
    p1, p2 = 50 / 100, 10 / 50
    pooled = 60 / 150
    z = (p1 - p2) / math.sqrt(pooled * (1 - pooled) * (1 / 100 + 1 / 50))
    assert t.z == pytest.approx(z) and t.z_p == pytest.approx(math.erfc(abs(z) / math.sqrt(2)))
    assert D.feature_drift(D.drift_tests(D.drift_profile(_samples(spark, base, {1: cur})), only_chosen=True)).collect()[0].test == "z"


def _check_statistics(spark, base, batches):
    got = {r.batch_id: r for r in D.pair_statistics(D.drift_profile(_samples(spark, base, batches))).collect()}
    assert set(got) == set(batches)
    for b, cur in batches.items():
        ks, w, js, chi, sd = _brute(base, cur)
        t = got[b]
        assert (t.n, t.m, t.k) == (len(base), len(cur), len(np.union1d(base, cur))), b
        assert t.ks_gap / (t.n * t.m) == pytest.approx(ks, abs=1e-12), b
        assert t.wasserstein == pytest.approx(w, rel=1e-9, abs=1e-12), b
        assert t.js_distance == pytest.approx(js, abs=1e-7 if js < 1e-6 else 1e-9), b
        assert t.base_std == pytest.approx(sd, rel=1e-12, abs=1e-12), b
        assert t.unseen == (chi is None), b
        if chi is not None:
            assert t.chi_stat == pytest.approx(chi, rel=1e-9, abs=1e-9), b
        smallest = min(base.min(), cur.min())
        assert (t.x1, t.x2) == (int((base == smallest).sum()), int((cur == smallest).sum())), b


def test_many_random_batches_match_numpy(spark):
    rng = np.random.default_rng(11)
    _check_statistics(spark, rng.integers(0, 60, 500),
                      {b: rng.integers(0, 70, int(rng.integers(1, 90))) for b in range(20)})


def test_odd_batches_match_numpy(spark):
    rng = np.random.default_rng(12)
    base = np.round(rng.normal(0.3, 0.4, 700), 4)
    _check_statistics(spark, base, {
        1: np.array([-5.0]), 2: np.array([9.0, 9.0, 9.5]), 3: base[:40] + 0.0001,
        4: np.round(rng.uniform(-2, 2, 95), 4), 5: np.array([float(base.min())] * 3),
        6: np.array([float(base.max()), float(base.min())])})


def test_hot_and_far_values_match_numpy(spark):
    """A third of the baseline is one value, and a few values lie far from the rest."""
    rng = np.random.default_rng(13)
    base = np.concatenate([np.zeros(1000), rng.integers(0, 5000, 2000), [10 ** 7, 10 ** 8]]).astype(float)
    _check_statistics(spark, base, {1: rng.choice(base, 100), 2: np.zeros(5), 3: np.array([1e8, 5e8]),
                                    4: rng.integers(-50, 9000, 100).astype(float)})


def test_baseline_of_one_value_and_features_on_one_side(spark):
    _check_statistics(spark, np.array([4.0] * 6), {1: np.array([4.0, 4.0]), 2: np.array([1.0, 4.0, 9.0])})
    one_sided = spark.createDataFrame([(-1, "score", 1.0, 2), (5, "num_comments", 1.0, 2)],
                                      "batch_id long, feature string, value double, rows long")
    assert D.pair_statistics(one_sided).count() == 0


def test_only_the_posts_of_the_baseline_are_scored_for_it(spark, tmp_path, monkeypatch):
    def row(batch, written, score):
        made_up = {"id": score, "title": "good", "author": "a", "score": score, "num_comments": 1, "batch_id": batch,
                   "created_at": written, "fetched_at": written, "written_at": written}
        return tuple(made_up.get(f.name) for f in POST_HISTORY.fields)

    early, late = (datetime(2025, 6, d, tzinfo=timezone.utc) for d in (2, 9))
    # Batch 1 was written again later, which does not count.
    rows = [row(1, early, 5), row(1, early, 6), row(1, late, 5), row(2, early, 6), row(3, late, 7)]
    spark.createDataFrame(rows, POST_HISTORY).write.parquet(f"{tmp_path}/post_history.parquet")
    spark.createDataFrame([("good", 2)], "term string, weight int").write.parquet(f"{tmp_path}/lexicon.parquet")
    want = sorted(map(tuple, plans.drift_profile(spark, str(tmp_path)).where("batch_id = -1").collect()))
    scored, score = [], plans.enrich_posts
    monkeypatch.setattr(plans, "enrich_posts", lambda posts, model: scored.append(posts.count()) or score(posts, model))
    assert sorted(map(tuple, plans.baseline_profile(spark, str(tmp_path)).collect())) == want and want
    assert scored == [3]
