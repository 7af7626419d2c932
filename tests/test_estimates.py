"""Tests for sketch error bounds, clustering quality and forecast accuracy against a naive last-value baseline."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import pairwise
from statistics import median

import numpy as np
import pyarrow.parquet as pq
import pytest

from beanmart.crosscheck import SqlLibrary
from beanmart.insights import queries
from beanmart.operators.slices import ROWS_PER_SLICE_SETTING
from beanmart.quality.queries import approx_reporting_codes
from tests import samples
from tests.comparing import assert_rows, run_sql


@pytest.fixture(scope="module")
def many_countries(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(params=["many_countries", "odd_sources", "empty_sources"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_exact_results(
    query_name: str, columns: str, folder: str, predicate: str = "true"
) -> list[tuple]:
    return run_sql(
        f"SELECT {columns} FROM ({SqlLibrary()[query_name]}) WHERE {predicate}", folder
    )[1]


def test_approx_market_scores_are_within_tolerance_and_monotonic(spark, folder):
    exact_scores = {
        country: scores
        for country, *scores in query_exact_results(
            "market_score", "country_id, size_score, growth_score", folder
        )
    }
    estimates = queries.approx_market_score(spark, folder).collect()
    assert sorted(row.country_id for row in estimates) == sorted(exact_scores)
    for row in estimates:
        assert [row.size_score, row.growth_score] == pytest.approx(
            exact_scores[row.country_id], abs=0.01 + 1 / len(exact_scores)
        )
        assert row.blend == pytest.approx(0.6 * row.size_score + 0.4 * row.growth_score)

    size_pairs = {(row.domestic_consumption_kg, row.size_score) for row in estimates}
    growth_pairs = {
        (-999 if row.cagr_5y_pct is None else row.cagr_5y_pct, row.growth_score)
        for row in estimates
    }
    for lower, higher in (
        *pairwise(sorted(size_pairs)),
        *pairwise(sorted(growth_pairs)),
    ):
        assert lower[0] < higher[0] and 0 <= lower[1] <= higher[1] <= 1


def test_approx_per_capita_quantiles_are_within_rank_error(spark, folder):
    values_by_year = defaultdict(list)
    for year, value in sorted(
        query_exact_results(
            "reported_years", "year, per_capita_kg", folder, "per_capita_kg IS NOT NULL"
        )
    ):
        values_by_year[year].append(value)
    estimates = queries.approx_per_capita_quantiles(spark, folder).collect()
    assert sorted(row[:2] for row in estimates) == [
        (year, pct) for year in values_by_year for pct in (10, 25, 50, 75, 90)
    ]
    for year, pct, country_count, value in estimates:
        values = values_by_year[year]
        assert country_count == len(values) and value in values
        tolerance = 0.01 * country_count + 1
        assert (
            bisect_left(values, value) + 1 - tolerance
            <= country_count * pct / 100
            <= bisect_right(values, value) + tolerance
        )


def test_approx_distinct_code_counts_are_within_tolerance(spark, folder):
    codes = defaultdict(list)
    for year, attribute, code in query_exact_results(
        "stage_coffee", "year, attribute, usda_code", folder, "value IS NOT NULL"
    ):
        codes[year, attribute].append(code)
    estimates = approx_reporting_codes(spark, folder).collect()
    assert sorted(row[:2] for row in estimates) == sorted(codes)
    for year, attribute, row_count, estimate in estimates:
        assert row_count == len(codes[year, attribute])
        assert estimate == pytest.approx(
            len(set(codes[year, attribute])), rel=0.05, abs=2
        )


@pytest.mark.parametrize(
    "sources", ["many_countries", "generated_sources", "odd_sources", "doubled_reports"]
)
def test_segments_have_low_within_cluster_variance(spark, request, sources):
    folder = request.getfixturevalue(sources)
    segments_df = queries.market_segments(spark, folder)
    feature_columns = "country_id, size_score, growth_score, percent_rank() OVER (ORDER BY per_capita_kg)"
    assert_rows(
        segments_df.drop("segment"),
        query_exact_results("market_score", feature_columns, folder),
    )

    rows = segments_df.collect()
    points = np.array([row[1:4] for row in rows])
    labels = np.array([row.segment for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    assert ((points - centroids[labels]) ** 2).sum() <= 0.6 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95


def test_segments_are_independent_of_slice_size_partitioning_and_row_order(
    spark, configure, many_countries, tmp_path
):
    expected = queries.market_segments(spark, many_countries).collect()
    for name in ("coffee_reports", "code_crosswalk", "country_list", "population_wide"):
        table = pq.read_table(f"{many_countries}/{name}.parquet")
        pq.write_table(
            table.take(np.random.default_rng(0).permutation(len(table))),
            tmp_path / f"{name}.parquet",
        )
    configure(ROWS_PER_SLICE_SETTING, 100)
    configure("spark.sql.shuffle.partitions", 7)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert_rows(queries.market_segments(spark, str(tmp_path)), expected)


def test_handles_fewer_markets_than_segments(spark, tidy_warehouse, empty_sources):
    assert (
        len(
            {
                row.segment
                for row in queries.market_segments(spark, tidy_warehouse).collect()
            }
        )
        == 3
    )
    assert queries.market_segments(spark, empty_sources).collect() == []


def median_relative_error(pairs) -> float:
    return median(abs(predicted - actual) / actual for predicted, actual in pairs)


def test_forecasts_every_country_with_positive_prior_year_consumption(spark, folder):
    consumption_kg = {
        (country, year): kg
        for country, year, kg in query_exact_results(
            "reported_years", "country_id, year, kg", folder
        )
    }
    latest_year = max((year for _, year in consumption_kg), default=0)
    expected = [
        (country, latest_year, kg, consumption_kg.get((country, latest_year)))
        for (country, year), kg in consumption_kg.items()
        if year == latest_year - 1 and kg > 0
    ]
    forecast_df = queries.forecast_consumption(spark, folder)
    assert_rows(forecast_df.drop("predicted_kg"), expected)
    assert all(0 < row.predicted_kg < float("inf") for row in forecast_df.collect())


@pytest.fixture
def doubled_reports(tmp_path):
    """Synthetic series with steady trends, missing years and occasional double- or triple-counted values."""
    rng, histories = random.Random(4), {}
    for i in range(200):
        growth_factor = rng.uniform(0.96, 1.1)
        years = [year for year in range(2000, 2025) if rng.random() < 0.9]
        multipliers = rng.choices([1, 2, 3], weights=[94, 3, 3], k=len(years))
        histories[f"M{i}"] = {
            year: 500 * growth_factor ** (year - 2000) * rng.gauss(1, 0.01) * multiplier
            for year, multiplier in zip(years, multipliers, strict=True)
        }
    return samples.write(samples.markets(histories), tmp_path)


def build_constant_growth_series(growth_factor: float) -> dict[int, float]:
    return {year: 500 * growth_factor ** (year - 2010) for year in range(2010, 2025)}


@pytest.fixture
def fast_growth(tmp_path):
    """Synthetic markets that grow by 27% to 40% a year."""
    return samples.write(
        samples.markets(
            {f"M{i}": build_constant_growth_series(1.27 + i / 920) for i in range(120)}
        ),
        tmp_path,
    )


def test_forecast_preserves_extreme_growth_rates_among_flat_noisy_markets(
    spark, tmp_path
):
    rng = random.Random(2)
    extreme_factors = {"UP": 1.26, "SOARING": 1.4, "DOWN": 0.75}
    flat_histories = {
        f"M{i}": {year: 500 * rng.gauss(1, 0.05) for year in range(2010, 2025)}
        for i in range(100)
    }
    folder = samples.write(
        samples.markets(
            flat_histories
            | {
                code: build_constant_growth_series(factor)
                for code, factor in extreme_factors.items()
            }
        ),
        tmp_path,
    )
    for query in (queries.forecast_consumption, queries.forecast_next_year):
        predicted_factors = {
            row.country_id: row.predicted_kg / row.last_kg
            for row in query(spark, folder).collect()
        }
        assert {
            code: predicted_factors[code] for code in extreme_factors
        } == pytest.approx(extreme_factors, rel=0.01)


@pytest.mark.parametrize(
    "sources", ["many_countries", "doubled_reports", "fast_growth"]
)
def test_forecast_beats_naive_baseline_on_holdout_year(spark, request, sources):
    rows = (
        queries.forecast_consumption(spark, request.getfixturevalue(sources))
        .filter("actual_kg > 0")
        .collect()
    )
    assert len(rows) >= 100
    error = median_relative_error((row.predicted_kg, row.actual_kg) for row in rows)
    assert error <= 0.8 * median_relative_error(
        (row.last_kg, row.actual_kg) for row in rows
    )


def test_next_year_forecast_beats_naive_baseline(spark, many_countries):
    # Coffee data extends one year past population data, so these values are not in the training set.
    consumption_rows = query_exact_results(
        "fact_coffee", "country_id, year, domestic_consumption_kg", many_countries
    )
    actual_kg = {
        (country, year): kg for country, year, kg in consumption_rows if kg and kg > 0
    }
    rows = [
        row
        for row in queries.forecast_next_year(spark, many_countries).collect()
        if row[:2] in actual_kg
    ]
    assert len(rows) >= 100
    error = median_relative_error(
        (row.predicted_kg, actual_kg[row[:2]]) for row in rows
    )
    assert error <= 0.8 * median_relative_error(
        (row.last_kg, actual_kg[row[:2]]) for row in rows
    )


def test_holdout_year_does_not_leak_into_predictions(spark, tmp_path):
    def get_predictions(name: str, holdout_units: int) -> list:
        histories = {
            f"M{slope}": {
                year: 100 + slope * (year - 2015) for year in range(2015, 2024)
            }
            for slope in range(6)
        }
        sample = samples.markets(
            {
                code: history | {2024: holdout_units}
                for code, history in histories.items()
            }
        )
        forecast_df = queries.forecast_consumption(
            spark, samples.write(sample, tmp_path / name)
        )
        return sorted(forecast_df.select("country_id", "predicted_kg").collect())

    assert get_predictions("low", 1) == get_predictions("high", 9000)
