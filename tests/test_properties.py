"""Properties: results do not depend on row order or partitioning; splits are
ordered and complete; Test targets never influence predictions."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salescast.operators import clean as C
from salescast.operators import forecast as M
from salescast.operators import series as S
from salescast.operators.profile import preview
from salescast.plans import modelling, series_prep
from salescast.sources.tables import read_make_translations, read_raw_sales
from tests.conftest import normalise_rows


def rows(df):
    return normalise_rows([tuple(r) for r in df.collect()])


def test_cleaning_ignores_row_order_and_partitioning(spark, small_dir):
    raw = read_raw_sales(spark, small_dir)
    translations = read_make_translations(spark, small_dir)
    base = rows(C.clean_sales(raw, translations))
    shuffled = raw.orderBy(F.rand(7)).repartition(13)
    assert rows(C.clean_sales(shuffled, translations)) == base
    assert rows(C.clean_sales(raw.coalesce(1), translations.repartition(3))) == base


def test_splits_are_ordered_and_complete(spark, small_dir):
    split = modelling.modelled_rows(spark, small_dir)
    per_month = split.groupBy("Make", "Body_Type", "Year_Month").agg(
        F.count_distinct("Split").alias("labels"), F.first("Split").alias("Split")
    )
    assert per_month.where("labels > 1").count() == 0
    rank = F.when(F.col("Split") == "Train", 0).when(F.col("Split") == "Validation", 1).otherwise(2)
    bounds = per_month.groupBy("Make", "Body_Type", "Split").agg(
        F.min("Year_Month").alias("lo"), F.max("Year_Month").alias("hi"), F.first(rank).alias("r")
    ).toPandas()
    for _, g in bounds.groupby(["Make", "Body_Type"]):
        g = g.sort_values("r")
        assert list(g.r) == [0, 1, 2]
        assert all(a < b for a, b in zip(g.hi.iloc[:-1], g.lo.iloc[1:]))


def test_test_targets_do_not_change_predictions(spark, small_dir):
    modelled = modelling.modelled_rows(spark, small_dir)
    series = modelled.select("Make", "Body_Type").distinct().orderBy("Make", "Body_Type").limit(6)
    subset = S.select_series(modelled, series, at_most=6)
    changed = subset.withColumn(
        "Units_Sold", F.when(F.col("Split") == "Test", F.col("Units_Sold") * 7 + 13).otherwise(F.col("Units_Sold"))
    )
    key = ["Make", "Body_Type", "Year_Month", "Split"]
    a = M.predictions(M.fit_series_models(subset)).select(*key, "Predicted_Units_Sold").toPandas()
    b = M.predictions(M.fit_series_models(changed)).select(*key, "Predicted_Units_Sold").toPandas()
    a = a.drop_duplicates().sort_values(key).reset_index(drop=True)
    b = b.drop_duplicates().sort_values(key).reset_index(drop=True)
    np.testing.assert_array_equal(a.Predicted_Units_Sold.to_numpy(), b.Predicted_Units_Sold.to_numpy())


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 1000)), min_size=2, max_size=40))
def test_kernel_row_order_does_not_matter(points):
    from salescast.operators.boosting import fit_many

    months = np.array([p[0] for p in points])
    x = np.stack([2015 + months // 12, months % 12 + 1, months], axis=1).astype(float)
    y = np.array([p[1] for p in points], dtype=float)
    perm = np.random.default_rng(len(points)).permutation(len(points))
    grid = [(5, 0.1, 2), (4, 0.05, 3)]
    for m1, m2 in zip(fit_many(x, y, grid), fit_many(x[perm], y[perm], grid)):
        np.testing.assert_allclose(m1.predict(x), m2.predict(x), rtol=1e-9, atol=1e-9)


def test_splits_stack_to_the_whole(spark, small_dir):
    table = series_prep.chronological_split(spark, small_dir).persist()
    parts = [S.filter_splits(table, (name,)) for name in ("Train", "Validation", "Test")]
    assert rows(S.union_splits(*parts)) == rows(table)
    order = ("Make", "Body_Type", "Year_Month", "Units_Sold")
    wanted = sorted(tuple(r[c] for c in order) for r in table.collect())[:3]
    assert [tuple(r[c] for c in order) for r in preview(table, 3, order).collect()] == wanted
    table.unpersist()
