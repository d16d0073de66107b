"""Kernel density curves equal a direct numpy evaluation; the binned curve stays within 1%."""

from __future__ import annotations

import numpy as np
import pytest

from riderisk.operators.density import kde_by_group


def _numpy_kde(values, points=1000):
    v = np.asarray(values, dtype=float)
    n, s = len(v), v.std(ddof=1)
    h = s * n ** (-0.2)
    lo, hi = v.min() - 0.5 * (v.max() - v.min()), v.max() + 0.5 * (v.max() - v.min())
    x = np.linspace(lo, hi, points)
    dens = np.exp(-0.5 * ((x[:, None] - v[None, :]) / h) ** 2).sum(axis=1) / (n * h * np.sqrt(2 * np.pi))
    return x, dens


@pytest.fixture(scope="module")
def samples():
    rng = np.random.default_rng(5)
    casual = np.round(rng.gamma(3.0, 4.0, 800) * 60) / 60
    member = np.round(rng.gamma(2.0, 4.0, 1500) * 60) / 60
    return {"casual": casual.tolist(), "member": member.tolist(), "single": [3.0], "flat": [2.0, 2.0]}


def _frame(spark, samples):
    rows = [(g, float(v)) for g, vals in samples.items() for v in vals]
    return spark.createDataFrame(rows, "g string, v double")


def test_exact_kde(spark, samples):
    out = kde_by_group(_frame(spark, samples), "g", "v", list(samples)).collect()
    got = {}
    for r in out:
        got.setdefault(r.g, {})[r.point] = (r.x, r.density)
    assert set(got) == {"casual", "member"}
    for g in ("casual", "member"):
        x, dens = _numpy_kde(samples[g])
        gx = np.array([got[g][p][0] for p in range(1, 1001)])
        gd = np.array([got[g][p][1] for p in range(1, 1001)])
        np.testing.assert_allclose(gx, x, rtol=1e-12, atol=1e-12)
        np.testing.assert_allclose(gd, dens, rtol=1e-9, atol=1e-15)


def test_binned_kde_within_one_percent(spark, samples):
    df = _frame(spark, samples)
    exact = {(r.g, r.point): r for r in kde_by_group(df, "g", "v", ["casual", "member"]).collect()}
    binned = {(r.g, r.point): r for r in
              kde_by_group(df, "g", "v", ["casual", "member"], bin_width=0.1).collect()}
    assert set(exact) == set(binned)
    for g in ("casual", "member"):
        top = max(r.density for (gg, _), r in exact.items() if gg == g)
        for p in range(1, 1001):
            assert binned[(g, p)].x == exact[(g, p)].x
            assert abs(binned[(g, p)].density - exact[(g, p)].density) <= 0.01 * top
