"""The Poisson model against a direct Newton-Raphson fit in numpy."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from ratekit.jobs import areas
from tests.conftest import tables_root
from tests.support import duckdb_rows
from ratekit.jobs.analyses_sql import TIDY_COUNTS_SQL


def newton_poisson(X, y, offset, iters=100):
    beta = np.zeros(X.shape[1])
    beta[0] = math.log(y.sum() / np.exp(offset).sum())
    for _ in range(iters):
        mu = np.exp(X @ beta + offset)
        grad = X.T @ (y - mu)
        hess = X.T @ (X * mu[:, None])
        step = np.linalg.solve(hess, grad)
        beta += step
        if np.max(np.abs(step)) < 1e-12:
            break
    return beta


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_poisson_matches_newton(spark, folder):
    tables_dir = os.path.join(tables_root(), folder)
    _, rows = duckdb_rows(tables_dir, TIDY_COUNTS_SQL)
    data = [
        r for r in rows
        if r[4] is not None and r[2] is not None and all(v is not None for v in (r[0], r[1], r[3])) and r[5] > 0
    ]
    def band(a):
        return "9" if a >= 90 else str(a // 10)

    levels = {
        "ethnicity": sorted({r[0] for r in data}),
        "gender": sorted({r[1] for r in data}),
        "age_band": sorted({band(r[2]) for r in data}),
        "icd_code": sorted({r[3] for r in data}),
    }
    ref = {"ethnicity": "white_nh", "gender": "Female", "age_band": "0", "icd_code": levels["icd_code"][0]}
    cols = [(f, lv) for f in levels for lv in levels[f] if lv != ref[f]]
    X = np.zeros((len(data), 1 + len(cols)))
    X[:, 0] = 1.0
    for i, r in enumerate(data):
        vals = {"ethnicity": r[0], "gender": r[1], "age_band": band(r[2]), "icd_code": r[3]}
        for j, (f, lv) in enumerate(cols, start=1):
            X[i, j] = 1.0 if vals[f] == lv else 0.0
    y = np.array([r[4] for r in data])
    off = np.log(np.array([r[5] for r in data]))
    beta = newton_poisson(X, y, off)
    expected = {("intercept", None): beta[0]}
    expected.update({k: beta[j] for j, k in enumerate(cols, start=1)})
    got = {(r.term, r.level): r for r in areas.poisson_rate_model(spark, tables_dir).collect()}
    for k, v in expected.items():
        assert got[k].estimate == pytest.approx(v, rel=1e-6, abs=1e-6)
        assert got[k].rate_ratio == pytest.approx(math.exp(v), rel=1e-6)
    for f in levels:
        assert got[(f, ref[f])].estimate == 0.0
