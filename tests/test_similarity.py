"""Fuzzy name matching agrees with a brute-force pairwise comparison. The misspelled names are synthetic."""

import random

import pytest

from beanmart.crosscheck import SqlLibrary
from beanmart.operators.similarity import find_nearest_names
from beanmart.quality import queries
from tests.comparing import assert_rows, run_sql


def edit_distance(left: str, right: str) -> int:
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        curr_row = [i]
        for j, right_char in enumerate(right):
            curr_row.append(
                min(
                    prev_row[j + 1] + 1,
                    curr_row[-1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
        prev_row = curr_row
    return prev_row[-1]


def name_distance(left: str, right: str) -> int:
    return edit_distance(left.strip().lower(), right.strip().lower())


def run_named_statement(name: str, folder: str) -> list[tuple]:
    return run_sql(SqlLibrary()[name], folder)[1]


@pytest.mark.parametrize(
    "bucket_limit", [500, 2], ids=["compared in buckets", "matched by patterns"]
)
def test_find_nearest_names_matches_brute_force(spark, bucket_limit):
    rng, alphabet = random.Random(3), "abé𐐨"

    def apply_random_edits(name: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.randint(0, len(name))
            name = (
                name[:pos]
                + rng.choice(["", *alphabet])
                + name[pos + rng.randrange(2) :]
            )
        return name

    names = ["".join(rng.choices(alphabet, k=rng.randrange(18))) for _ in range(120)]
    candidates = [(name, f"c{i}") for i, name in enumerate(names)]
    query_names = {
        "",
        "unlike any other",
        *(apply_random_edits(name) for name in names * 2),
    }
    nearest = {
        name: min(
            (edit_distance(name, other), candidate) for other, candidate in candidates
        )
        for name in query_names
    }

    actual = find_nearest_names(
        spark.createDataFrame([(name,) for name in query_names], "name string"),
        spark.createDataFrame(candidates, "name string, candidate string"),
        bucket_limit,
    )
    assert_rows(
        actual,
        [
            (name, best, distance)
            for name, (distance, best) in nearest.items()
            if distance <= 2
        ],
    )


@pytest.mark.parametrize(
    "sources", ["odd_sources", "generated_sources", "empty_sources"]
)
def test_suggested_crosswalk_entries(spark, request, sources):
    folder = request.getfixturevalue(sources)
    countries = [
        (row[0], row[4])
        for row in run_named_statement("dim_country", folder)
        if row[4] is not None
    ]
    expected = []
    for source, code, name in run_named_statement("unmatched_codes", folder):
        if source == "coffee" and name is not None:
            distance, *country = min(
                (name_distance(name, country_name), country_id, country_name)
                for country_id, country_name in countries
            )
            expected.append(
                (code, name, *([*country, distance] if distance <= 2 else [None] * 3))
            )
    assert_rows(queries.suggest_crosswalk_entries(spark, folder), expected)


@pytest.mark.parametrize("sources", ["odd_sources", "generated_sources"])
def test_crosswalk_name_mismatches(spark, request, sources):
    folder = request.getfixturevalue(sources)
    countries = {row[0]: row[4] for row in run_named_statement("dim_country", folder)}
    mappings = {
        (code, name, iso3, countries.get(iso3))
        for code, name, iso3, _ in run_named_statement("stage_crosswalk", folder)
    }
    expected = [
        (code, name, iso3, country_name, name_distance(name, country_name))
        for code, name, iso3, country_name in mappings
        if None not in (code, name, country_name)
        and 2 * name_distance(name, country_name)
        > max(len(name.strip()), len(country_name.strip()))
    ]
    assert expected
    actual = queries.crosswalk_name_mismatches(spark, folder)
    assert actual.columns == [
        "usda_code",
        "usda_name",
        "country_id",
        "country_name",
        "distance",
    ]
    assert_rows(actual, expected)
