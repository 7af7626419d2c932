"""End-to-end CLI tests, from source files to printed reports. All source files are synthetic."""

import re

import pytest

from beanmart import cli
from beanmart.reports import DISPLAY_ORDER, REPORTS
from beanmart.warehouse import tables
from beanmart.warehouse.store import Warehouse
from tests import samples
from tests.comparing import assert_rows

FILES = {
    "coffee": """Country_Code,Country_Name,Market_Year,Attribute_Description,Value
AV,Avalor,2024,Domestic Consumption,6100
BK,Brakken,2024,Domestic Consumption,4500
BK,"Brakken,2024,Imports,1
""",
    "population": """Source,made up

Updated,never

Country Name,Country Code,2024,
Avalor,AVL,90,
Brakken,BRK,10,
""",
    "countries": "ISO2 CODE;ISO3 CODE;ONU CODE;LABEL EN;geo_point_2d\nAL;AVL;1;Avalor;1, 2\nAV;BRK;2;Brakken;3, 4\n",
    "crosswalk": "usda_code,usda_name,iso3,note\nAV,Avalor,AVL,\nBK,Brakken,BRK,\n",
}


@pytest.fixture
def command(spark, monkeypatch, capsys):
    """Provide a helper that runs a CLI command in the test SparkSession, checks its exit status, and returns stdout."""
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)

    def run(*args: object, status: int = 0) -> str:
        assert cli.main(list(map(str, args))) == status
        return capsys.readouterr().out

    return run


def test_ingest_export_restore_and_query_end_to_end(spark, command, tmp_path):
    file_args = []
    for kind, text in FILES.items():
        (tmp_path / f"{kind}.csv").write_text(text)
        file_args += ["--file", f"{kind}={tmp_path}/{kind}.csv"]
    warehouse_dir = tmp_path / "here"
    export_dir = tmp_path / "export"
    restored_dir = tmp_path / "there"

    assert "coffee.csv" in command("audit", *file_args)
    command("run", warehouse_dir, *file_args, "--run-id", "monday")
    assert "quarantine.source_lines with 1 rows (run monday)" in command(
        "status", warehouse_dir
    )
    command("export", warehouse_dir, export_dir)
    command("restore", restored_dir, export_dir)

    output = command("report", restored_dir, "recommended_markets", "count=1")
    assert "Avalor" in output and "Brakken" not in output
    ranking_sql = "SELECT country_name, market_rank FROM analytics.market_score"
    command(
        "sql",
        restored_dir,
        ranking_sql,
        "--output",
        tmp_path / "ranking",
        "--format",
        "csv",
    )
    assert_rows(
        spark.read.csv(str(tmp_path / "ranking"), header=True),
        [("Avalor", "1"), ("Brakken", "2")],
    )


def test_individual_steps_match_full_run(
    spark, command, tidy_sources, tidy_warehouse, warehouse
):
    command("extract", warehouse.root.uri, "--tables", tidy_sources)
    command("load", warehouse.root.uri, "--tables", tidy_sources)
    command("build", warehouse.root.uri)
    assert_rows(
        warehouse.read(tables.MARKET_SCORE),
        Warehouse(spark, tidy_warehouse).read(tables.MARKET_SCORE),
    )


def test_staging_crosswalk_leaves_other_staging_tables_unchanged(
    command, filled, tmp_path
):
    (tmp_path / "crosswalk.csv").write_text(FILES["crosswalk"])
    command("stage", filled.root.uri, "--file", f"crosswalk={tmp_path}/crosswalk.csv")
    assert_rows(
        filled.read(tables.COFFEE_CROSSWALK),
        [("AV", "Avalor", "AVL", None), ("BK", "Brakken", "BRK", None)],
    )
    assert filled.snapshot().holds(
        [tables.COFFEE, tables.POPULATION, tables.COUNTRY_CODES], "first"
    )


def test_revision_updates_report_output(command, filled, tmp_path):
    revision = (
        1,
        samples.NEW_YEAR,
        samples.NEW_YEAR,
        "BK",
        "Brakken",
        2024,
        samples.CONSUMPTION,
        9000,
    )
    samples.write_rows(
        tmp_path / "release.parquet", samples.REVISION_COLUMNS, [revision]
    )
    command("revise", filled.root.uri, tmp_path / "release.parquet")
    assert "Brakken" in command("report", filled.root.uri, "headline_kpis")


def test_stream_uses_warehouse_lookup_tables(command, filled, tmp_path):
    samples.write_rows(
        tmp_path / "inbox" / "reports.parquet",
        samples.REPORT_COLUMNS,
        samples.build_clean_sample().reports,
    )
    command("stream", filled.root.uri, "fact_coffee", tmp_path / "inbox")
    assert_rows(filled.read(tables.LIVE_FACT_COFFEE), filled.read(tables.FACT_COFFEE))


def test_report_prints_rows_in_rank_order(command, configure, odd_warehouse):
    configure("spark.beanmart.rowsPerSlice", 8)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    output = command("report", odd_warehouse, "market_score", "--rows", 3)
    assert re.findall(r"\|(\d+) *\|$", output, re.MULTILINE) == ["1", "2", "3"]
    assert DISPLAY_ORDER.keys() <= REPORTS.keys()


def test_incremental_load_and_correction_leave_expired_directories(
    command, filled, tmp_path
):
    new_year = samples.Sample(
        samples.build_consumption_reports("ZZ", None, 2025, [3]),
        population=[("EIS", "Eisland", {2025: 9})],
    )
    command(
        "years", filled.root.uri, "--tables", samples.write(new_year, tmp_path / "raw")
    )
    (tmp_path / "corrections.csv").write_text("usda_code,iso3\n zz,eis\n")
    command("correct", filled.root.uri, tmp_path / "corrections.csv")
    assert_rows(
        filled.read(tables.MARKET_SCORE).select("country_name", "year"),
        [("Eisland", 2025)],
    )
    assert command("expired", filled.root.uri) == ""
    assert (
        command("expired", filled.root.uri, "--retention-days", 0).count(
            "/market_score/"
        )
        == 2
    )


def test_user_errors_log_message_and_exit_nonzero(
    command, caplog, warehouse, tidy_warehouse
):
    command("build", warehouse.root.uri, status=1)
    assert "build the warehouse first" in caplog.text
    command("report", tidy_warehouse, "key_violations", status=1)
    assert "the raw table coffee_reports.parquet is needed" in caplog.text
    command("report", tidy_warehouse, "top_markets", "colour=red", status=1)
    assert "top_markets has no options ['colour']" in caplog.text


def test_lists_every_report_with_description(command):
    assert len(command("reports").splitlines()) == 2 * len(REPORTS)
