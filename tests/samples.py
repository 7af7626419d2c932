"""Small raw datasets for tests. All countries, values and data quality issues are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

CONSUMPTION = "Domestic Consumption"
ATTRIBUTES = (CONSUMPTION, "Production", "Imports", "Exports")
NEW_YEAR = datetime(2026, 1, 1, tzinfo=timezone.utc)

REPORT_COLUMNS = (
    "country_code",
    "country_name",
    "market_year",
    "attribute_description",
    "reported_value",
)
REVISION_COLUMNS = ("revision_id", "released_at", "received_at", *REPORT_COLUMNS)

_TYPES = {
    **dict.fromkeys(["line_no", "line_id", "revision_id"], pa.int64()),
    **dict.fromkeys(["released_at", "received_at"], pa.timestamp("us", tz="UTC")),
}


@dataclass
class Sample:
    """Rows for the six raw tables. Line numbers are added on write."""

    reports: list[tuple] = field(default_factory=list)
    crosswalk: list[tuple] = field(default_factory=list)
    countries: list[tuple] = field(default_factory=list)
    population: list[tuple[str, str | None, Mapping[int, object]]] = field(
        default_factory=list
    )
    revisions: list[tuple] = field(default_factory=list)
    files: dict[tuple[str, str], list[str]] = field(default_factory=dict)


def write_rows(path: Path, columns: Sequence[str], rows: Iterable[Sequence]) -> None:
    """Write rows to a Parquet file, casting all columns except IDs and timestamps to string."""
    records = [
        {
            name: cell if cell is None or name in _TYPES else str(cell)
            for name, cell in zip(columns, row, strict=True)
        }
        for row in rows
    ]
    schema = pa.schema([(name, _TYPES.get(name, pa.string())) for name in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write(sample: Sample, output_dir: Path) -> str:
    """Write a sample as a directory of raw Parquet tables and return its path."""

    def add_line_numbers(rows: Iterable[tuple]) -> list[tuple]:
        """Prepend line numbers and reverse the rows so readers cannot rely on physical row order."""
        return [(line_no, *row) for line_no, row in enumerate(rows, start=1)][::-1]

    years = sorted(
        {year for *_, values_by_year in sample.population for year in values_by_year}
    ) or [2024]
    tables = {
        "coffee_reports": (REPORT_COLUMNS, sample.reports),
        "coffee_revisions": (REVISION_COLUMNS, sample.revisions),
        "code_crosswalk": (
            ("line_no", "usda_code", "usda_name", "iso3", "note"),
            add_line_numbers(sample.crosswalk),
        ),
        "country_list": (
            (
                "line_no",
                "iso2_code",
                "iso3_code",
                "onu_code",
                "label_en",
                "geo_point_2d",
            ),
            add_line_numbers(sample.countries),
        ),
        "population_wide": (
            ("country_code", "country_name", *(f"y{year}" for year in years)),
            [
                (code, name, *map(values_by_year.get, years))
                for code, name, values_by_year in sample.population
            ],
        ),
        "source_lines": (
            ("line_id", "file_kind", "file_name", "line_text"),
            add_line_numbers(
                (*file_key, line)
                for file_key, lines in sample.files.items()
                for line in lines
            ),
        ),
    }
    for name, (columns, rows) in tables.items():
        write_rows(output_dir / f"{name}.parquet", columns, rows)
    return str(output_dir)


def build_consumption_reports(
    code: str, name: str | None, first_year: int, values: Iterable[object]
) -> list[tuple]:
    """Build consumption report rows for consecutive years."""
    return [
        (code, name, year, CONSUMPTION, value)
        for year, value in enumerate(values, start=first_year)
    ]


def markets(consumption: Mapping[str, Mapping[int, object]]) -> Sample:
    """Build a sample where each country has one code across all sources and a population of 1,000 per reported year."""
    return Sample(
        reports=[
            (code, code, year, CONSUMPTION, units)
            for code, years in consumption.items()
            for year, units in years.items()
        ],
        crosswalk=[(code, code, code, None) for code in consumption],
        countries=[(None, code, None, code.title(), None) for code in consumption],
        population=[
            (code, code, dict.fromkeys(years, 1000))
            for code, years in consumption.items()
        ],
    )


def build_clean_sample() -> Sample:
    """Build three markets with results verifiable by hand, plus one code for each panel exclusion reason."""
    years = range(2019, 2025)
    return Sample(
        reports=[
            *build_consumption_reports(
                "AV", "Avalor", 2019, [3000, 3500, 4000, 4600, 5300, 6100, 6500]
            ),
            *build_consumption_reports(
                "BK", "Brakken", 2019, [4000, 4100, 4200, 4300, 4400, 4500]
            ),
            *build_consumption_reports("CM", "Corma", 2019, [10] * 6),
            *build_consumption_reports("CN", "North Corma", 2024, [5]),
            *build_consumption_reports("DW", "Dunwall", 2019, [700] * 6),
            *build_consumption_reports("E4", "Eastern Union", 2024, [40000]),
            *build_consumption_reports("KV", "Korvia", 2024, [20]),
            *build_consumption_reports("ZZ", "Nowhere", 2024, [1]),
            ("AV", "Avalor", 2024, "Production", 1800),
            ("AV", "Avalor", 2024, "Imports", 4500),
            ("BK", "Brakken", 2024, "Imports", 5000),
            ("CM", "Corma", 2024, "Production", 300),
            ("AV", "Avalor", 2024, "Closing Reserves", 77),
            ("AV", "Avalor", "2023.5", CONSUMPTION, 99),
        ],
        crosswalk=[
            ("AV", "Avalor", "AVL", "is the short code of Eisland"),
            ("BK", "Brakken", "BRK", None),
            ("CM", "Corma", "COR", None),
            ("CN", "North Corma", "COR", "former territory"),
            ("DW", "Dunwall", "DUN", "has no population"),
            ("E4", "Eastern Union", None, "trade bloc"),
            ("KV", "Korvia", "XKV", "not a listed country"),
        ],
        countries=[
            ("AL", "AVL", 1, "Avalor", "35.5, 103.25"),
            ("BR", "BRK", 2, "Brakken", "54.0, -2.5"),
            ("CO", "COR", 3, "Corma", "15.0, 47.0"),
            ("DU", "DUN", 4, "Dunwall", "23.0, 121.0"),
            ("AV", "EIS", 5, "Eisland", "46.0, 8.0"),
        ],
        population=[
            ("AVL", "Avalor", dict.fromkeys(years, 1_410_000_000)),
            ("BRK", "Brakken", dict.fromkeys(years, 69_000_000)),
            ("COR", "Corma, Rep.", dict.fromkeys(years, 40_000_000)),
            ("WLD", "World", dict.fromkeys(years, 8_000_000_000)),
        ],
    )


DIRTY_FILES = {
    ("coffee", "a.csv"): [
        "\ufeffValue,Country_Code,Unit,Country_Name,Market_Year,Attribute_Description",
        '12,007,bags,"Isle ""Seven"", East",2024,Imports',
        " \t",
        '"3"," av",bags,Av"alor,2023.0,Exports',
        "4,BK,bags,Brakken,2024",
        '5,BK,bags,"Brakken,2024,Imports',
        "6,BK,bags,Brakken,2024,Imports,",
        '7,BK,bags,"Brak"ken,2024,Imports',
        "Value,Country_Code,Unit,Country_Name,Market_Year,Attribute_Description",
    ],
    ("coffee", "b + c.csv"): [
        "",
        'Country_Code,"Country_Name",Market_Year,Attribute_Description,Value',
        "CM,,2022,Production",
    ],
    ("coffee", "lacks_value.csv"): [
        "Country_Code,Country_Name,Market_Year,Attribute_Description",
        "CM,Corma,2020,Imports",
    ],
    ("population", "a.csv"): [
        '"Data Source","unclosed',
        "",
        "Country Name,Country Code,1800,",
        "",
        "",
        "Country Name,Country Code,Indicator,2023,2024,",
        '"Corma, Rep.",cor,x,100.9,bad,',
        "World,N/A,x,7",
    ],
    ("population", "b.csv"): [
        "1",
        "2",
        "3",
        "4",
        "2024,Country Code,1999,Country Name,",
        "5,AVL,-6,Avalor,",
    ],
    ("population", "only_preamble.csv"): ["Data Source", ""],
    ("countries", "B.csv"): [
        "ISO3 CODE;geo_shape;ISO2 CODE;ONU CODE;LABEL EN;geo_point_2d",
        'avl;"{""ring"": [' + "1;" * 20_000 + ']}";NA;4.0;Ävalor;"1.5, 2"',
        "AVL;;AL;5;Later line;3, 4",
    ],
    ("countries", "a.csv"): [
        "ISO2 CODE;ISO3 CODE;ONU CODE;LABEL EN;geo_point_2d",
        "AL;AVL;6;Later file;5, 6",
        "BR;BRK",
    ],
    ("crosswalk", "a.csv"): [
        "usda_code,usda_name,iso3,note",
        '007,Isle,avl,"one, two"',
        'E4,Union,"",',
    ],
    ("crosswalk", "broken_header.csv"): [
        'usda_code,usda_name,iso3,"note',
        "BK,Brakken,BRK,",
    ],
    ("readme", "notes.txt"): ["not a source"],
}


def build_dirty_sample() -> Sample:
    """Build 40 countries with every kind of bad data, many ties, and a skewed key holding a third of the reports."""
    rng = random.Random(7)
    sample = Sample(files=DIRTY_FILES)
    dirty_values = [
        None,
        "",
        "NA",
        "abc",
        "1,000",
        "10d",
        "inf",
        "0",
        "-4",
        " 12 ",
        "1e2",
        ".5",
    ]

    def add_noise(value: object) -> object:
        return rng.choice(dirty_values) if rng.random() < 0.12 else value

    for i in range(40):
        code, iso3 = f"C{i}", f"I{i:02d}"
        name = (
            rng.choice([None, "Twin", "Ünal", "𐐀land"]) if i % 5 == 0 else f"Land {i}"
        )
        sample.countries.append(
            (
                f"C{rng.randrange(70)}",
                iso3,
                add_noise(i),
                name,
                f"{add_noise(1.5)},{add_noise(-2)}",
            )
        )
        sample.crosswalk.append((code, name, iso3, None))
        if i != 13:
            sample.population.append(
                (
                    iso3,
                    name,
                    {year: add_noise(1000 + i * year) for year in range(2008, 2025)},
                )
            )
        baseline = rng.choice([10, 10, 20, 250])
        slope = rng.choice([0, 0, 0.25, 2, -0.5])
        for year in range(2008 if i % 7 else 2022, 2026):
            for attribute in rng.sample(ATTRIBUTES, rng.choice([3, 4, 4])):
                raw_code = rng.choice([code, code, code.lower(), f"\t{code}\u00a0"])
                value = (
                    baseline + slope * (year - 2008)
                    if attribute == CONSUMPTION
                    else rng.randrange(4)
                )
                sample.reports.append(
                    (raw_code, name, year, attribute, add_noise(value))
                )

    sample.countries += [
        (" ", "  ", "4.5", "Blank", "1"),
        ("XX", " i03", 3, "Second listing", "1,2,3"),
        sample.countries[4],
        ("NA", "N/A", None, "No code", None),
        ("C1", "UNUSED", 2**31, "Land 41", "a,b"),
        ("C1", "SILENT", None, "Silent", ""),
    ]
    sample.crosswalk += [
        ("\u2003", "Blank", " ", "NA"),
        ("c1", "Land 1", "I01", "listed twice"),
        ("C2", "Land 2", "I03", "second target"),
        ("C4", "Land 4", None, "later listing without a target"),
        ("007", "Old Province", "I06", "former territory"),
        ("BLOC", "Bloc", "NULL", None),
        ("LOST", "Lost", "GONE", None),
        ("IDLE", "Silent", "SILENT", None),
        (None, "No code", "I08", None),
    ]
    sample.population += [
        (" ", "Blank", {2023: "100.9", 2024: "9007199254740993"}),
        ("N/A", None, {2024: 5}),
        ("WLD", "World", {2023: "1e19", 2024: 8e9}),
        ("wld ", "World ", {2024: 8e9}),
        ("VOID", "No numbers", {2024: "n.a."}),
    ]
    sample.reports += [
        *build_consumption_reports(" ", "Blank", 2022, [1, 2, 3]),
        *build_consumption_reports("007", "Old Province", 2020, [10, None, 250, 1]),
        *build_consumption_reports("BLOC", "Bloc", 2023, [900, "x"]),
        *build_consumption_reports("LOST", " LÄND 1 ", 2024, [3]),
        *build_consumption_reports("na", "𐐨lan", 2024, [3]),
        *build_consumption_reports("na", None, 2024, [3]),
        *build_consumption_reports("NA", "No code", 2024, [3]),
        *(
            ("C9", "Land 9", year, CONSUMPTION, 5)
            for year in (None, "x", "2020.5", "2.02e3")
        ),
        *(
            ("C9", "Land 9", year, CONSUMPTION, 5)
            for year in (2**31, 2**31 - 1, -(2**31))
        ),
        ("C9", "Land 9", 2024, "domestic consumption", 5),
        ("C9", "Land 9", 2024, None, 5),
    ]
    sample.reports += [("C11", "Land 11", 2024, CONSUMPTION, "0.25")] * (
        len(sample.reports) // 2
    )

    codes = [*(f"C{i}" for i in range(15)), " ", "007", "BLOC", "IDLE", "NEW", None]
    for i in range(400):
        released_at = NEW_YEAR + timedelta(hours=rng.choice([-1, 0, 23, 30, 240]))
        received_at = released_at + timedelta(
            seconds=rng.choice([-1.5, 0, 86_400, 86_400.5, 900_000])
        )
        fields = (
            rng.choice(codes),
            "Revised",
            rng.choice([2019, 2024, 2024, 2026, "x"]),
            rng.choice(ATTRIBUTES),
        )
        sample.revisions.append(
            (i, None if i % 9 == 0 else released_at, received_at, *fields, add_noise(i))
        )
    early_ts = NEW_YEAR - timedelta(days=30)
    sample.revisions += [
        *sample.revisions[:20],
        (999, early_ts, early_ts - timedelta(seconds=0.5), *[None] * 5),
    ]
    rng.shuffle(sample.revisions)
    rng.shuffle(sample.reports)
    return sample
