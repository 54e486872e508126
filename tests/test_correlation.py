"""Correlations against NumPy, with missing values and columns that only vary elsewhere."""

import numpy as np
import pytest

from churnkit.operators.profiling import correlation_matrix


def test_pairs_match_numpy_on_their_complete_rows(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(1e6, 1.0, 400)
    rows = [(float(v), float(2 * v + rng.normal()) if k % 3 else None, 0.1 if k % 5 else None,
             float("nan") if k % 2 else float(k), None) for k, v in enumerate(x)]
    # The last two columns meet in rows where one of them is constant.
    rows = [(*r, 7.7 if r[3] == r[3] else float(k)) for k, r in enumerate(rows)]
    names = ["x", "y", "constant", "half", "empty", "steady"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in names)).repartition(5)
    found = {(r.col_a, r.col_b): r.r for r in correlation_matrix(df, names).collect()}
    assert len(found) == len(names) ** 2
    values = np.array([[np.nan if v is None else v for v in r] for r in rows])
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            both = values[~np.isnan(values[:, i]) & ~np.isnan(values[:, j])]
            assert found[a, b] == found[b, a]
            if len(both) < 2 or np.ptp(both[:, i]) == 0 or np.ptp(both[:, j]) == 0:
                assert found[a, b] is None
            else:
                assert found[a, b] == pytest.approx(np.corrcoef(both[:, i], both[:, j])[0, 1], abs=1e-9)
    assert found["half", "steady"] is None and found["x", "x"] == 1.0
