"""Odds ratios of measurements, against a plain fit. Screenings are made up for the tests."""

import numpy as np
import pandas as pd

from sparkworks.plans import screenings as sc


def frame(spark, values, outcome):
    rows = [(i, *[str(x) for x in v], str(int(o))) for i, (v, o) in enumerate(zip(values.tolist(), outcome))]
    return sc.type_screenings(spark.createDataFrame(rows, ", ".join(["screening_id bigint", *[f"{c} string" for c in sc.MEASUREMENTS], "outcome string"])))


def test_odds_ratios_equal_a_plain_fit(spark):
    rng = np.random.default_rng(3)
    values = rng.integers(0, 40, size=(700, 8))
    outcome = rng.random(700) < 1 / (1 + np.exp(-(values[:, 1] - values[:, 7]) / 12))
    kept = (values[:, 1:6] != 0).all(1)
    x = (pd.DataFrame(values[kept]).rank() / kept.sum()).to_numpy()
    x, y, w = np.column_stack([x, np.ones(len(x))]), outcome[kept], np.zeros(9)
    for _ in range(15):
        p = 1 / (1 + np.exp(-x @ w))
        information = (x * (p * (1 - p))[:, None]).T @ x
        w = w + np.linalg.solve(information, x.T @ (y - p))
    error = np.sqrt(np.diag(np.linalg.inv(information)))
    got = sc.risk_factors(frame(spark, values, outcome)).toPandas()
    assert got["measurement"].tolist() == sc.MEASUREMENTS and set(got["n_rows"]) == {kept.sum()}
    for column, z in (("odds_ratio", 0), ("ci_low", -1.96), ("ci_high", 1.96)):
        assert np.allclose(got[column], np.exp(w + z * error)[:8], rtol=1e-5)


def test_without_a_finite_fit_ratios_are_missing(spark):
    rng = np.random.default_rng(4)
    values = rng.integers(1, 40, size=(300, 8))
    doubled = values.copy()
    doubled[:, 2] = doubled[:, 1]
    for v, outcome in ((values, values[:, 1] > 20), (values, np.ones(300)), (doubled, rng.random(300) < 0.5), (values[:0], [])):
        got = sc.risk_factors(frame(spark, v, outcome)).collect()
        assert [(r["measurement"], r["n_rows"], r["odds_ratio"], r["ci_high"]) for r in got] == [(c, len(v), None, None) for c in sc.MEASUREMENTS]
