"""Tests for sketches and models: error bounds, accuracy on a holdout year, and absence of data leakage."""

import bisect
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from comarca import queries
from comarca.operators.regression import fit_linear, fit_logistic
from comarca.plans import models
from comarca.plans.star import build_star
from comarca.queries.profiles_sql import RAW_CELLS
from comarca.queries.reports_sql import POPULATION_YEAR_OVER_YEAR, PROVINCE_YEAR_SUMMARY
from comarca.queries.tables_sql import FACT_POPULATION_MUNICIPALITY, with_star_ctes
from comarca.sources.datasets import require_layer
from tests.awkward_data import generate_edge_case_datasets
from tests.support import (
    get_data_dir,
    make_df,
    collect_sorted_rows,
    run_sql,
    arrow_to_tuples,
    write_datasets,
)

DECLINE_EXAMPLES = f"""
WITH changes AS ({POPULATION_YEAR_OVER_YEAR})
SELECT ref_year, country_id, cpro, mun_number, total_change < 0 FROM changes
SEMI JOIN (SELECT * REPLACE (ref_year + 1 AS ref_year) FROM changes WHERE total_change IS NOT NULL)
USING (country_id, cpro, mun_number, ref_year) WHERE total_change IS NOT NULL"""


@pytest.fixture(scope="module", params=["generated", "awkward"])
def folder(request, spark, tmp_path_factory):
    if request.param == "generated":
        return get_data_dir("sf0.01")
    return write_datasets(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_datasets()
    )


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    exact_sql = f"SELECT table_name, column_name, count(*), count(*) - count(cell), count(DISTINCT cell) FROM ({RAW_CELLS})"
    expected = sorted(arrow_to_tuples(run_sql(folder, f"{exact_sql} GROUP BY ALL")))
    actual = collect_sorted_rows(
        queries.profiles.approx_distinct_profile(spark, folder)
    )
    assert actual == [
        (*row[:-1], pytest.approx(row[-1], rel=0.05, abs=2)) for row in expected
    ]


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, folder):
    populations_by_year = defaultdict(list)
    for _, _, _, year, population, _, _ in arrow_to_tuples(
        run_sql(folder, FACT_POPULATION_MUNICIPALITY)
    ):
        bisect.insort(populations_by_year[year], population)
    actual = collect_sorted_rows(
        queries.reports.approx_population_quantiles(spark, folder)
    )
    assert len(actual) == 7 * len(populations_by_year)
    for year, pct, n, estimate in actual:
        min_rank = bisect.bisect_left(populations_by_year[year], estimate) + 1
        max_rank = bisect.bisect_right(populations_by_year[year], estimate)
        tolerance = 0.005 * n + 1
        assert n == len(populations_by_year[year]) and min_rank <= max_rank
        assert min_rank - tolerance <= n * pct / 100 <= max_rank + tolerance


def test_clusters_converge_with_inertia_no_worse_than_quartiles(spark, folder):
    mean_exprs = (
        f"avg(total_value) FILTER (economic_sector = '{label}')"
        for label in models.MAIN_SECTORS.values()
    )
    sql = f"""
        SELECT country_id, cpro, {", ".join(mean_exprs)}
        FROM fact_economic_sector WHERE total_value BETWEEN 0 AND 100 GROUP BY ALL"""
    expected = sorted(
        row
        for row in arrow_to_tuples(run_sql(folder, with_star_ctes(sql)))
        if None not in row
    )
    rows = collect_sorted_rows(
        queries.models.cluster_provinces_by_sector(spark, folder)
    )
    assert [row[:-1] for row in rows] == [pytest.approx(row) for row in expected]

    rows.sort(key=lambda row: row[5])
    points = np.array([row[2:6] for row in rows])
    clusters = np.array([row[6] for row in rows])
    distances = {
        cluster_id: ((points - points[clusters == cluster_id].mean(axis=0)) ** 2).sum(
            axis=1
        )
        for cluster_id in set(clusters)
    }
    assigned_distances = np.array(
        [distances[cluster_id][i] for i, cluster_id in enumerate(clusters)]
    )
    assert set(clusters) <= {0, 1, 2, 3}
    assert (
        assigned_distances <= np.min(list(distances.values()), axis=0) + 1e-9
    ).mean() >= 0.98
    assert (
        assigned_distances.sum()
        <= sum(
            ((quartile - quartile.mean(axis=0)) ** 2).sum()
            for quartile in np.array_split(points, 4)
        )
        + 1e-9
    )


def test_decline_model_outperforms_base_rate_baseline(spark, folder, lake):
    examples = arrow_to_tuples(run_sql(folder, DECLINE_EXAMPLES))
    actual = collect_sorted_rows(
        queries.models.predict_population_decline(spark, folder, lake.root)
    )
    assert [row[:-1] for row in actual] == sorted(
        row[1:] for row in examples if row[0] == 2024
    )
    declined, probability = np.array([row[-2:] for row in actual], dtype=float).T
    assert ((probability >= 0) & (probability <= 1)).all()
    base_rate = np.mean([row[-1] for row in examples if row[0] < 2024])
    error, baseline_error = (
        ((prediction - declined) ** 2).mean() for prediction in (probability, base_rate)
    )
    metrics_df = spark.read.parquet(lake.path("reports/population_decline_2024_error"))
    assert collect_sorted_rows(metrics_df, "error", "baseline_error") == [
        pytest.approx((error, baseline_error), rel=1e-4)
    ]
    if len(actual) >= 1000:
        assert error <= 0.85 * baseline_error


def test_mortality_model_outperforms_median_rate_baseline(spark, folder, lake):
    sql = f"FROM ({PROVINCE_YEAR_SUMMARY}) WHERE population_total > 0 AND total_deaths >= 0"
    examples = arrow_to_tuples(run_sql(folder, sql))
    actual = collect_sorted_rows(
        queries.models.model_province_mortality(spark, folder, lake.root)
    )
    assert [row[:-1] for row in actual] == sorted(
        row[:2] + row[3:5] for row in examples if row[2] == 2023
    )
    population, deaths, predicted = np.array([row[2:] for row in actual], dtype=float).T
    assert (np.isfinite(predicted) & (predicted >= 0)).all()
    baseline = population * np.median(
        [row[4] / row[3] for row in examples if row[2] < 2023]
    )
    error, baseline_error = (
        np.median(abs(np.log1p(prediction) - np.log1p(deaths)))
        for prediction in (predicted, baseline)
    )
    metrics_df = spark.read.parquet(lake.path("reports/province_mortality_2023_error"))
    assert collect_sorted_rows(metrics_df, "error", "baseline_error") == [
        pytest.approx((error, baseline_error), rel=1e-9)
    ]
    if len(actual) >= 50:
        assert error <= 0.7 * baseline_error


@pytest.mark.parametrize(
    ("predict", "year", "hidden"),
    [
        (models.predict_decline, 2024, {"population": "population", "sector": "total"}),
        (models.predict_mortality, 2023, {"deaths": "total"}),
    ],
)
def test_holdout_values_do_not_leak_into_predictions(spark, predict, year, hidden):
    staged = require_layer(spark, get_data_dir("sf0.01"), "staged")
    perturbed = {
        dataset: staged[dataset].withColumn(
            column, F.expr(f"IF(ref_year >= {year}, {column} * 3, {column})")
        )
        for dataset, column in hidden.items()
    }
    before, after = (
        predict(build_star(tables), year) for tables in (staged, staged | perturbed)
    )
    assert before.error < before.baseline_error and before.error != after.error
    assert [row[-1] for row in collect_sorted_rows(before.rows)] == [
        row[-1] for row in collect_sorted_rows(after.rows)
    ]


@pytest.mark.parametrize(
    ("predict", "first_year"),
    [(models.predict_decline, 2010), (models.predict_mortality, 2008)],
)
def test_year_without_training_data_is_still_scored(spark, predict, first_year):
    rows = predict(
        build_star(require_layer(spark, get_data_dir("sf0.001"), "staged")), first_year
    ).rows.collect()
    assert rows and all(np.isfinite(row[-1]) and row[-1] >= 0 for row in rows)


@pytest.mark.parametrize("examples", [3, 100])
def test_fit_linear_recovers_slope_and_drops_constant_and_null_features(
    spark, examples
):
    rng = random.Random(2)
    rows = [(x, 1.0, None, 3 * x + 2) for x in (rng.random() for _ in range(examples))]
    model = fit_linear(
        make_df(spark, "x double, flat double, gone double, y double", rows),
        ["x", "flat", "gone"],
        "y",
    )
    assert model.weights == {"x": pytest.approx(3, rel=0.01)}


def test_fit_logistic_stays_finite_on_single_class_data(spark):
    train_df = spark.range(50).selectExpr("id AS x", "true AS y")
    assert (
        0.9
        < train_df.select(fit_logistic(train_df, ["x"], "y").probability()).first()[0]
        < 1
    )
