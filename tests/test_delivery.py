"""Tests for ingesting delivered text files. The malformed lines are synthetic test data."""

import csv
import gzip
import random
from collections import Counter

import pytest

from beanmart.operators import joins
from beanmart.plans import staging
from beanmart.sources.delimited import header_candidates, parse_lines
from beanmart.sources.delivery import COFFEE_FILES, POPULATION_FILES, Delivery
from beanmart.sources.text_files import TextFiles
from tests.comparing import assert_rows, final_plan
from tests.samples import DIRTY_FILES


def write_file(path, lines, line_ending="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(line + line_ending for line in lines).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)


@pytest.fixture(scope="module", params=["\n", "\r\n"], ids=["LF", "CRLF"])
def delivery(request, spark, tmp_path_factory):
    delivery_dir = tmp_path_factory.mktemp("delivery")
    for (kind, name), lines in DIRTY_FILES.items():
        write_file(delivery_dir / kind / name, lines, request.param)
    return Delivery.in_folder(spark, str(delivery_dir))


def test_coffee_columns_are_resolved_from_each_file_header(delivery):
    assert_rows(
        staging.coffee(delivery.coffee),
        [
            ("007", 'Isle "Seven", East', 2024, "Imports", 12.0, 720_000.0),
            ("AV", 'Av"alor', 2023, "Exports", 3.0, 180_000.0),
            ("CM", None, 2022, "Production", None, None),
        ],
    )


def test_population_years_are_parsed_from_header_after_preamble(delivery):
    assert_rows(
        staging.population(delivery.population),
        [
            ("COR", "Corma, Rep.", 2023, 100),
            (None, "World", 2023, 7),
            ("AVL", "Avalor", 2024, 5),
            ("AVL", "Avalor", 1999, -6),
        ],
    )


def test_country_deduplication_keeps_first_line_of_first_file(delivery):
    assert_rows(
        staging.country_codes(delivery.countries),
        [(None, "AVL", 4, "Ävalor", 1.5, 2.0), ("BR", "BRK", None, None, None, None)],
    )


def test_crosswalk_fields_remain_strings(delivery):
    expected = [("007", "Isle", "AVL", "one, two"), ("E4", "Union", None, None)]
    assert_rows(staging.crosswalk(delivery.crosswalk), expected)


def test_malformed_lines_and_invalid_files_are_quarantined(delivery):
    rejected_rows = delivery.rejected_lines().collect()
    assert Counter(
        (row.file_name.rpartition("/")[2], row.reason) for row in rejected_rows
    ) == {
        ("a.csv", "broken quoting"): 2,
        ("a.csv", "too many cells"): 1,
        ("lacks_value.csv", "needed column missing"): 2,
        ("only_preamble.csv", "needed column missing"): 2,
        ("broken_header.csv", "needed column missing"): 2,
    }
    assert '5,BK,bags,"Brakken,2024,Imports' in {row.line_text for row in rejected_rows}


def test_audit_reports_status_and_counts_per_file(delivery):
    audit_by_file = {
        (kind, name.rpartition("/")[2]): tuple(counts)
        for kind, name, *counts in delivery.audit().collect()
    }
    assert audit_by_file["coffee", "a.csv"] == (True, 6, 7, 3, 1)
    assert audit_by_file["coffee", "b + c.csv"] == (True, 5, 1, 0, 1)
    assert audit_by_file["coffee", "lacks_value.csv"] == (False, 4, 1, 0, 0)
    assert audit_by_file["population", "a.csv"] == (True, 6, 2, 0, 1)
    assert audit_by_file["population", "only_preamble.csv"] == (False, 0, 0, 0, 0)


def test_line_parsing_matches_strict_csv_reader(spark, tmp_path):
    rng = random.Random(5)
    lines = [
        "".join(rng.choices('a\\ ;,,""', k=rng.randint(1, 12))) for _ in range(3000)
    ]
    expected = []
    for line in filter(str.strip, lines):
        try:
            [fields] = csv.reader([line], strict=True)
        except csv.Error:
            continue
        if len(fields) <= 4:
            expected.append(fields + [None] * (4 - len(fields)))
    write_file(tmp_path / "random.csv", ["usda_code,usda_name,iso3,note", *lines])
    assert_rows(
        Delivery(spark, {"crosswalk": str(tmp_path)}).crosswalk.drop("line_no"),
        expected,
    )


POPULATION_HEADER_LINES = [
    "a preamble line that is longer than a block",
    "",
    "third",
    "",
    " ",
    "Country Code,Country Name,2024,",
]
POPULATION_HEADER_LINES += [f"C{i},Land {i},{i}," for i in range(12)]
POPULATION_ROWS = [(f"C{i}", f"Land {i}", 2024, i) for i in range(12)]


@pytest.mark.parametrize("name", ["plain.csv", "packed.csv.gz"])
def test_parsing_is_independent_of_input_splits(spark, configure, tmp_path, name):
    configure("spark.sql.files.maxPartitionBytes", 24)
    write_file(tmp_path / name, POPULATION_HEADER_LINES)
    assert_rows(
        staging.population(
            Delivery(spark, {"population": str(tmp_path / name)}).population
        ),
        POPULATION_ROWS,
    )


def test_parses_files_when_headers_exceed_broadcast_limit(
    spark, configure, monkeypatch, tmp_path
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.files.maxPartitionBytes", 100)
    for name in ("one.csv", "two.csv"):
        write_file(tmp_path / name, POPULATION_HEADER_LINES)
    parsed = parse_lines(
        TextFiles(spark, "population", str(tmp_path)).lines(), [POPULATION_FILES]
    )
    population_df = staging.population(parsed.records(POPULATION_FILES))
    assert "Broadcast" not in final_plan(population_df)
    assert_rows(population_df, POPULATION_ROWS * 2)


def test_reads_multipart_file(spark, tmp_path):
    for part_index, start in enumerate(range(0, len(POPULATION_HEADER_LINES), 4)):
        write_file(
            tmp_path / "long.csv" / f"part-{part_index:05d}.txt",
            POPULATION_HEADER_LINES[start : start + 4],
        )
    delivery = Delivery(spark, {"population": str(tmp_path)}, in_parts=True)
    assert_rows(staging.population(delivery.population), POPULATION_ROWS)


def test_unknown_or_missing_file_kind_raises(spark):
    with pytest.raises(ValueError, match="unknown kinds"):
        Delivery(spark, {"tea": "anywhere"})
    with pytest.raises(ValueError, match="no coffee files"):
        staging.coffee(Delivery(spark, {}).coffee)


CROSSWALK_LINES = ["usda_code,usda_name,iso3,note", "AV,Avalor,AVL,"]


@pytest.mark.parametrize("name", ["_b.csv", ".b.csv", "_late/b.csv"])
def test_hidden_file_raises_error_with_file_name(spark, tmp_path, name):
    for file in ("a.csv", name):
        write_file(tmp_path / file, CROSSWALK_LINES)
    with pytest.raises(ValueError, match=f"would skip 1 hidden file.*{name}"):
        Delivery(spark, {"crosswalk": str(tmp_path)}).audit()


def test_empty_file_is_audited_and_quarantined(spark, tmp_path):
    for name, lines in {
        "a 100%.csv": CROSSWALK_LINES,
        "empty.csv": [],
        "empty.csv.gz": [],
        "_SUCCESS": [],
    }.items():
        write_file(tmp_path / name, lines)
    delivery = Delivery(spark, {"crosswalk": str(tmp_path)})
    audit_by_file = {
        name.rpartition("/")[2]: tuple(counts)
        for _, name, *counts in delivery.audit().collect()
    }
    empty_file_audits = dict.fromkeys(
        ["empty.csv", "empty.csv.gz"], (False, 0, 0, 0, 0)
    )
    assert audit_by_file == {"a 100%.csv": (True, 4, 1, 0, 0), **empty_file_audits}
    assert_rows(
        delivery.rejected_lines().select("line_text", "reason"),
        [(None, "needed column missing")] * 2,
    )


def test_detects_header_in_later_input_split(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 2000)
    write_file(tmp_path / "late.csv", ["\ufeff", *[" "] * 5000, *CROSSWALK_LINES])
    assert_rows(
        Delivery(spark, {"crosswalk": str(tmp_path)}).crosswalk.select("iso3"),
        [("AVL",)],
    )


def test_lines_are_not_sorted_and_are_split_once(spark, tmp_path):
    write_file(tmp_path / "a.csv", DIRTY_FILES["coffee", "a.csv"] * 50)
    lines_df = TextFiles(spark, "coffee", str(tmp_path)).lines()
    candidates_df = header_candidates(lines_df, [COFFEE_FILES])
    assert "Sort" not in final_plan(candidates_df) and candidates_df.count() == 3
    assert final_plan(parse_lines(lines_df, [COFFEE_FILES]).frame).count("split(") == 1

    delivery = Delivery(spark, {"coffee": str(tmp_path)})
    assert all(
        "split(" not in final_plan(df)
        for df in (delivery.coffee, delivery.rejected_lines())
    )
    materialized_df = spark.read.parquet(*delivery.coffee.inputFiles())
    assert (
        materialized_df.filter("line_text IS NOT NULL").count()
        == delivery.rejected_lines().count()
        == 150
    )
