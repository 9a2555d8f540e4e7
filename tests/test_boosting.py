"""The boosting kernel against a slow brute-force version of the same rules,
and the per-series Spark jobs against their laws."""

from __future__ import annotations

import numpy as np
import pytest

from salescast.operators.boosting import fit, fit_many
from salescast.plans import modelling


def brute_tree(x, r, idx, depth):
    """Exhaustive best split per node; ties go to the lower feature, then the
    lower threshold (the first one found)."""
    if depth == 0:
        return ("leaf", r[idx].mean())
    best = None
    for f in range(x.shape[1]):
        values = np.unique(x[idx, f])
        for a, b in zip(values[:-1], values[1:]):
            t = (a + b) / 2
            left, right = idx[x[idx, f] <= t], idx[x[idx, f] > t]
            nl, nr = len(left), len(right)
            gain = nl * nr / (nl + nr) * (r[left].mean() - r[right].mean()) ** 2
            if best is None or gain > best[0] + 1e-9 * abs(best[0]):
                best = (gain, f, t, left, right)
    if best is None:
        return ("leaf", r[idx].mean())
    _, f, t, left, right = best
    return ("split", f, t, brute_tree(x, r, left, depth - 1), brute_tree(x, r, right, depth - 1))


def brute_eval(tree, row):
    while tree[0] == "split":
        tree = tree[3] if row[tree[1]] <= tree[2] else tree[4]
    return tree[1]


def brute_boost(x, y, n, rate, depth, query):
    f_train = np.full(len(y), y.mean())
    f_query = np.full(len(query), y.mean())
    for _ in range(n):
        tree = brute_tree(x, y - f_train, np.arange(len(y)), depth)
        f_train = f_train + rate * np.array([brute_eval(tree, row) for row in x])
        f_query = f_query + rate * np.array([brute_eval(tree, row) for row in query])
    return f_query


def monthly_rows(rng, n):
    months = np.sort(rng.choice(np.arange(100), size=n, replace=True))
    x = np.stack([2012 + months // 12, months % 12 + 1, months - months.min()], axis=1).astype(float)
    return x, rng.integers(1, 500, size=n).astype(float)


@pytest.mark.parametrize("seed", range(6))
def test_kernel_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    x, y = monthly_rows(rng, int(rng.integers(4, 40)))
    later = x.max(axis=0) + np.array([[0, 0, 1], [1, -11, 2], [1, -10, 3]])
    query = np.vstack([x, later])
    grid = [(4, 0.1, 1), (5, 0.1, 2), (3, 0.05, 3), (2, 0.05, 4)]
    for (n, rate, depth), model in zip(grid, fit_many(x, y, grid)):
        np.testing.assert_allclose(model.predict(query), brute_boost(x, y, n, rate, depth, query), rtol=1e-9, atol=1e-7)


def test_lockstep_equals_one_setting_at_a_time():
    rng = np.random.default_rng(7)
    x, y = monthly_rows(rng, 60)
    grid = [(100, 0.1, 2), (200, 0.05, 3), (300, 0.05, 4), (400, 0.03, 3)]
    for (n, rate, depth), model in zip(grid, fit_many(x, y, grid)):
        assert np.array_equal(model.predict(x), fit(x, y, n, rate, depth).predict(x))


def test_constant_series_predicts_the_constant():
    x = np.array([[2020, m, m - 1] for m in range(1, 13)], dtype=float)
    model = fit(x, np.full(12, 42.0), 50, 0.1, 3)
    assert np.all(model.predict(np.vstack([x, [[2021, 5, 16]]])) == 42.0)


def test_training_error_never_rises():
    rng = np.random.default_rng(3)
    x, y = monthly_rows(rng, 50)
    errors = [np.mean((fit(x, y, n, 0.1, 2).predict(x) - y) ** 2) for n in (1, 5, 20, 60)]
    assert all(a >= b - 1e-9 for a, b in zip(errors, errors[1:]))


def test_stump_backtest_matches_brute_force(spark, small_dir):
    out = modelling.stump_boosting_backtest(spark, small_dir).toPandas()
    rows = modelling.modelled_rows(spark, small_dir).toPandas()
    assert len(out) == len(rows)
    merged = rows.merge(
        out, on=["Make", "Body_Type", "Year_Month", "Units_Sold", "Split"], how="inner"
    ).drop_duplicates(["Make", "Body_Type", "Year_Month", "Units_Sold", "Split"])
    for (_, _), series in list(merged.groupby(["Make", "Body_Type"]))[:25]:
        train = series[series.Split == "Train"]
        x = train[["Year", "Month", "Month_Since_Start"]].to_numpy(float)
        y = train.Units_Sold.to_numpy(float)
        q = series[["Year", "Month", "Month_Since_Start"]].to_numpy(float)
        np.testing.assert_allclose(series.Predicted_Units_Sold.to_numpy(), brute_boost(x, y, 3, 0.1, 1, q), rtol=1e-9)


def test_batched_series_equal_single_fits():
    rng = np.random.default_rng(11)
    grid = [(30, 0.1, 2), (20, 0.05, 3), (10, 0.05, 4)]
    series = [monthly_rows(rng, int(rng.integers(3, 50))) for _ in range(9)]
    from salescast.operators.boosting import fit_batch

    for (x, y), models in zip(series, fit_batch(series, grid)):
        for single, batched in zip(fit_many(x, y, grid), models):
            assert np.array_equal(single.predict(x), batched.predict(x))


def test_partition_stream_carries_series_across_batches():
    import pandas as pd

    from salescast.operators import series_fit

    rng = np.random.default_rng(5)
    frames = []
    for s in range(5):
        months = pd.date_range("2015-01-01", periods=20, freq="MS")
        frames.append(pd.DataFrame({
            "Make": f"M{s}", "Body_Type": "SUV", "MakeID": s,
            "Year_Month": [d.date() for d in months], "Units_Sold": rng.integers(1, 99, 20),
            "Year": months.year, "Month": months.month, "Month_Since_Start": np.arange(20),
            "Split": ["Train"] * 16 + ["Validation"] * 2 + ["Test"] * 2,
        }))
    rows = pd.concat(frames, ignore_index=True)
    grid = ((10, 0.1, 2), (5, 0.1, 3))
    # Arrow batches of 7 rows split every series across batches
    batches = [rows.iloc[i:i + 7] for i in range(0, len(rows), 7)]
    streamed = pd.concat(series_fit.fit_partition(iter(batches), grid, ("Make", "Body_Type"), 2))
    whole = pd.concat([series_fit.fit_series_frame(f, grid, ("Make", "Body_Type")) for f in frames])
    key = ["Make", "kind", "Year_Month", "setting"]
    a = streamed.sort_values(key).reset_index(drop=True)
    b = whole.sort_values(key).reset_index(drop=True)
    assert len(a) == len(b) == 5 * (20 + 2)
    np.testing.assert_allclose(a.Predicted_Units_Sold.fillna(-1), b.Predicted_Units_Sold.fillna(-1))


def test_stored_models_reproduce_predictions(spark, small_dir):
    from salescast.operators import forecast as M

    fitted = modelling.fitted_grid(spark, small_dir).cache()
    models = M.model_table(fitted)
    rescored = M.predict_with_models(modelling.modelled_rows(spark, small_dir), models).toPandas()
    original = M.predictions(fitted).toPandas()
    key = ["Make", "Body_Type", "Year_Month", "Units_Sold", "Split"]
    a = rescored.sort_values(key).reset_index(drop=True)
    b = original[key + ["Predicted_Units_Sold"]].sort_values(key).reset_index(drop=True)
    assert len(a) == len(b)
    np.testing.assert_allclose(a.Predicted_Units_Sold.to_numpy(), b.Predicted_Units_Sold.to_numpy(), rtol=1e-12)
    fitted.unpersist()


def test_failed_fit_is_reported_and_others_continue():
    import pandas as pd

    from salescast.operators import series_fit

    def series(make, units):
        months = pd.date_range("2016-01-01", periods=20, freq="MS")
        return pd.DataFrame({
            "Make": make, "Body_Type": "SUV", "MakeID": 1,
            "Year_Month": [d.date() for d in months], "Units_Sold": units,
            "Year": months.year, "Month": months.month, "Month_Since_Start": np.arange(20),
            "Split": ["Train"] * 16 + ["Validation"] * 2 + ["Test"] * 2,
        })

    good = series("Good", np.arange(1, 21, dtype=float))
    bad = series("Bad", np.r_[np.nan, np.arange(2, 21, dtype=float)])  # a missing target, made up
    out = series_fit.fit_series_group([bad, good], ((5, 0.1, 2), (3, 0.1, 3)), ("Make", "Body_Type"))
    settings = out[out.kind == "setting"]
    assert not settings[settings.Make == "Bad"].fitted.any()
    assert settings[settings.Make == "Bad"].error.str.contains("missing or infinite").all()
    assert settings[settings.Make == "Good"].fitted.all()
    rows = out[out.kind == "row"]
    assert set(rows.Make) == {"Good"} and len(rows) == 20
