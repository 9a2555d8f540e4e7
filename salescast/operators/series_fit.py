"""Per-series fit, selection and prediction on a pandas frame.

``fit_series_frame`` is the function Spark runs once per series inside
``groupBy(series).applyInPandas``.  It receives every modelled row of one
series (with its Split and time features) and returns, in one frame:

* one ``kind='row'`` row per input row, predicted by the winning setting;
* one ``kind='setting'`` row per grid setting: its validation MAE or its
  failure message, whether it won, and for the winner the fitted trees.

A setting that fails to fit is reported and skipped; the others go on.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from salescast.operators.boosting import BoostedTrees, fit, fit_batch, fit_many

FEATURES = ("Year", "Month", "Month_Since_Start")

ROW_FIELDS = (
    "MakeID",
    "Year_Month",
    "Units_Sold",
    "Year",
    "Month",
    "Month_Since_Start",
    "Split",
    "Predicted_Units_Sold",
)


def _fit_grid(x: np.ndarray, y: np.ndarray, grid) -> tuple[list, list]:
    """Models and error messages per setting; one failing setting does not
    stop the others."""
    try:
        return list(fit_many(x, y, list(grid))), [None] * len(grid)
    except Exception:  # fall back to one fit per setting to isolate failures
        models, errors = [], []
        for n_estimators, rate, depth in grid:
            try:
                models.append(fit(x, y, n_estimators, rate, depth))
                errors.append(None)
            except Exception as exc:  # reported per setting, never raised
                models.append(None)
                errors.append(f"{type(exc).__name__}: {exc}")
        return models, errors


def _mae(model: BoostedTrees, x: np.ndarray, y: np.ndarray) -> float:
    return float(np.mean(np.abs(model.predict(x) - y)))


def _arrays(pdf: pd.DataFrame):
    """One series' rows sorted by month, features, targets and split masks."""
    pdf = pdf.sort_values(["Year_Month", "Units_Sold"], kind="mergesort").reset_index(drop=True)
    x = pdf[list(FEATURES)].to_numpy(dtype=float)
    y = pdf["Units_Sold"].to_numpy(dtype=float)
    train = (pdf["Split"] == "Train").to_numpy()
    val = (pdf["Split"] == "Validation").to_numpy()
    return pdf, x, y, train, val


def _assemble(pdf, x, y, val, models, errors, grid, keys) -> pd.DataFrame:
    """Validation MAE per setting, the winner (lowest MAE, earlier on ties),
    and the output frame of one series."""
    models, errors = list(models), list(errors)
    key_values = {k: pdf[k].iloc[0] for k in keys}
    maes: list[float | None] = []
    for i, model in enumerate(models):
        if model is None:
            maes.append(None)
            continue
        if not val.any():
            models[i], errors[i] = None, "ValueError: no validation rows"
            maes.append(None)
            continue
        mae = _mae(model, x[val], y[val])
        if not np.isfinite(mae):
            models[i], errors[i] = None, "ValueError: non-finite validation error"
            maes.append(None)
            continue
        maes.append(mae)

    winner = None
    for i, mae in enumerate(maes):
        if mae is not None and (winner is None or mae < maes[winner]):
            winner = i

    settings = []
    for i, (n_estimators, rate, depth) in enumerate(grid):
        chosen = i == winner
        model = models[i] if chosen else None
        settings.append(
            {
                **key_values,
                "kind": "setting",
                "setting": i,
                "n_estimators": int(n_estimators),
                "learning_rate": float(rate),
                "max_depth": int(depth),
                "validation_mae": maes[i],
                "fitted": models[i] is not None,
                "error": errors[i],
                "chosen": chosen,
                "base_value": model.base if model is not None else None,
                "tree_count": model.n_trees if model is not None else None,
                "node_feature": model.feature.ravel().tolist() if model is not None else None,
                "node_threshold": model.threshold.ravel().tolist() if model is not None else None,
                "node_value": model.value.ravel().tolist() if model is not None else None,
            }
        )
    out = pd.DataFrame(settings)
    if winner is not None:
        rows = pdf[list(keys) + [c for c in ROW_FIELDS if c != "Predicted_Units_Sold"]].copy()
        rows["Predicted_Units_Sold"] = models[winner].predict(x)
        rows["kind"] = "row"
        out = pd.concat([rows, out], ignore_index=True)
    for c in ("node_feature", "node_threshold", "node_value"):
        out[c] = [v if isinstance(v, list) else None for v in out[c]]
    return _typed(out, keys)


# Output columns of the per-series frame with their pandas dtypes, so frames
# of fitted and failed series concatenate without dtype guessing.
_OUTPUT_DTYPES = {
    "kind": object,
    "MakeID": "float64",
    "Year_Month": object,
    "Units_Sold": "float64",
    "Year": "float64",
    "Month": "float64",
    "Month_Since_Start": "float64",
    "Split": object,
    "Predicted_Units_Sold": "float64",
    "setting": "float64",
    "n_estimators": "float64",
    "learning_rate": "float64",
    "max_depth": "float64",
    "validation_mae": "float64",
    "fitted": object,
    "error": object,
    "chosen": object,
    "base_value": "float64",
    "tree_count": "float64",
    "node_feature": object,
    "node_threshold": object,
    "node_value": object,
}


def _typed(out: pd.DataFrame, keys) -> pd.DataFrame:
    """Every output column present, with its declared dtype."""
    for c, dtype in _OUTPUT_DTYPES.items():
        if c not in out.columns:
            out[c] = pd.Series([None] * len(out), index=out.index, dtype=object)
        out[c] = out[c].astype(dtype)
    return out[list(keys) + list(_OUTPUT_DTYPES)]


def fit_series_frame(pdf: pd.DataFrame, grid: tuple, keys: tuple[str, ...]) -> pd.DataFrame:
    """Fit every grid setting on the series' Train rows, pick the lowest
    Validation MAE (the earlier setting wins ties) and predict every row."""
    pdf, x, y, train, val = _arrays(pdf)
    if train.any():
        models, errors = _fit_grid(x[train], y[train], grid)
    else:
        models, errors = [None] * len(grid), ["ValueError: no training rows"] * len(grid)
    return _assemble(pdf, x, y, val, models, errors, grid, keys)


def fit_series_group(frames: list[pd.DataFrame], grid: tuple, keys: tuple[str, ...]) -> pd.DataFrame:
    """``fit_series_frame`` for several series at once: their trees are grown
    together by the batched kernel.  If the batch fails, each series is fitted
    on its own, so one bad series cannot fail the others."""
    prepared = [_arrays(f) for f in frames]
    fittable = [i for i, p in enumerate(prepared) if p[3].any()]
    try:
        fits = fit_batch([(prepared[i][1][prepared[i][3]], prepared[i][2][prepared[i][3]]) for i in fittable], list(grid))
        by_series = dict(zip(fittable, fits))
    except Exception:  # isolate the failure: fit series one by one below
        by_series = {}
    outs = []
    for i, (pdf, x, y, _, val) in enumerate(prepared):
        if i in by_series:
            outs.append(_assemble(pdf, x, y, val, by_series[i], [None] * len(grid), grid, keys))
        else:
            outs.append(fit_series_frame(frames[i], grid, keys))
    return pd.concat(outs, ignore_index=True)


def fit_partition(batches, grid: tuple, keys: tuple[str, ...], batch_series: int):
    """Fit the series of one partition whose rows arrive sorted by series key
    in Arrow batches.  Complete series are fitted ``batch_series`` at a time;
    the series at the end of a batch may continue in the next one, so it is
    carried over.  Memory is bounded by one batch plus one series."""
    keys = list(keys)
    pending: list[pd.DataFrame] = []
    carry = None
    for pdf in batches:
        if carry is not None:
            pdf = pd.concat([carry, pdf], ignore_index=True)
        if pdf.empty:
            continue
        last = pdf[keys].iloc[-1]
        is_last = (pdf[keys] == last).all(axis=1).to_numpy()
        carry = pdf[is_last]
        done = pdf[~is_last]
        pending.extend(g for _, g in done.groupby(keys, sort=False, dropna=False))
        while len(pending) >= batch_series:
            yield fit_series_group(pending[:batch_series], grid, tuple(keys))
            pending = pending[batch_series:]
    if carry is not None and not carry.empty:
        pending.append(carry)
    for start in range(0, len(pending), batch_series):
        yield fit_series_group(pending[start : start + batch_series], grid, tuple(keys))


def stump_frame(pdf: pd.DataFrame, rounds: int, learning_rate: float, keys: tuple[str, ...]) -> pd.DataFrame:
    """Depth-one boosting for ``rounds`` rounds on the Train rows of one
    series; every input row gets the final value as its prediction."""
    pdf = pdf.sort_values(["Year_Month", "Units_Sold"], kind="mergesort").reset_index(drop=True)
    x = pdf[list(FEATURES)].to_numpy(dtype=float)
    y = pdf["Units_Sold"].to_numpy(dtype=float)
    train = (pdf["Split"] == "Train").to_numpy()
    out = pdf[list(keys) + ["Year_Month", "Units_Sold", "Split"]].copy()
    if train.any():
        out["Predicted_Units_Sold"] = fit(x[train], y[train], rounds, learning_rate, 1).predict(x)
    else:
        out["Predicted_Units_Sold"] = np.nan
    return out


def model_from_row(row) -> BoostedTrees:
    """Rebuild a stored model from its ``series_models`` row."""
    n = int(row["tree_count"])
    depth = int(row["max_depth"])
    size = 2 ** (depth + 1) - 1
    feature = np.asarray(row["node_feature"], dtype=np.int64)
    width = feature.size // max(n, 1) if n else size
    return BoostedTrees(
        base=float(row["base_value"]),
        learning_rate=float(row["learning_rate"]),
        max_depth=depth,
        feature=feature.reshape(n, width),
        threshold=np.asarray(row["node_threshold"], dtype=float).reshape(n, width),
        value=np.asarray(row["node_value"], dtype=float).reshape(n, width),
    )


def predict_frame(rows: pd.DataFrame, models: pd.DataFrame, columns: tuple[str, ...]) -> pd.DataFrame:
    """Predict one series' rows with its stored model (none: no rows out)."""
    out = rows[list(columns)].copy()
    if models.empty or rows.empty:
        return out.iloc[0:0].assign(Predicted_Units_Sold=pd.Series(dtype=float))
    model = model_from_row(models.iloc[0])
    out["Predicted_Units_Sold"] = model.predict(rows[list(FEATURES)].to_numpy(dtype=float))
    return out
