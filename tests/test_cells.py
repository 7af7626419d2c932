"""Tests for parsing raw string values. All malformed inputs are synthetic."""

import pytest

from beanmart.functions import cells

MISSING_VALUE_CASES = dict.fromkeys([None, *cells.MISSING_MARKERS])
UNSUPPORTED_NUMBER_FORMATS = [
    "1,000",
    "10d",
    "1f",
    "0x10",
    "inf",
    "Infinity",
    "True",
    "\u0663",
]
NON_NUMERIC_CASES = dict.fromkeys(
    [
        *MISSING_VALUE_CASES,
        *UNSUPPORTED_NUMBER_FORMATS,
        "abc",
        ".",
        "1e",
        "1 2",
        "5\n",
        "\u00a05",
        "1e999",
    ]
)

PARSER_CASES = {
    cells.text: {**MISSING_VALUE_CASES, " NA": " NA", "na": "na", " Côte ": " Côte "},
    cells.code: {
        **MISSING_VALUE_CASES,
        "CH": "CH",
        "007": "007",
        " ch\t": "CH",
        "\u00a0é b\u2003": "É B",
        "\u3000x\n": "X",
        "na": "NA",
        " NA": "NA",
        " \t": "",
        "\u200bx": "\u200bX",
    },
    cells.number: {
        **NON_NUMERIC_CASES,
        "12": 12.0,
        " 12\t": 12.0,
        "+5": 5.0,
        ".5": 0.5,
        "5.": 5.0,
        "-1E3": -1000.0,
    },
    cells.whole_number: {
        **NON_NUMERIC_CASES,
        "2020": 2020,
        " 2020.0 ": 2020,
        "2.02e3": 2020,
        "2020.5": None,
        "007": 7,
        "1e03": 1000,
        "20.5": None,
        "202\n": None,
        "20x0": None,
        "2020.0000000000000001": None,
        "202000000000000000000000e-20": 2020,
        "1e-400": None,
        "-0.0e99999999999": 0,
        "2147483647": 2**31 - 1,
        "2147483648": None,
        "-2147483648": -(2**31),
    },
    cells.truncated_number: {
        **NON_NUMERIC_CASES,
        "100.9": 100,
        "\t-100.9 ": -100,
        "-0.5": 0,
        "99.9999999999999999999": 99,
        "0.99999999999999999999": 0,
        "-.00123e5": -123,
        "-9223372036854775808.9": -(2**63),
        "1e-400": 0,
        "1.5e6": 1_500_000,
        "9007199254740993.0": 2**53 + 1,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        "1e30": None,
    },
    cells.comparable_name: {None: None, "\u00a0Île Verte ": "île verte"},
    cells.is_missing: {
        **dict.fromkeys(MISSING_VALUE_CASES, True),
        " ": False,
        "na": False,
        "0": False,
    },
}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("reader", PARSER_CASES, ids=lambda reader: reader.__name__)
def test_parser_returns_expected_values(spark, configure, reader, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    df = spark.createDataFrame(
        [(raw_value,) for raw_value in PARSER_CASES[reader]], "cell string"
    )
    assert (
        dict(df.select("cell", cells.evaluate_once(reader("cell"))).collect())
        == PARSER_CASES[reader]
    )


def test_parses_long_values_without_truncation(spark):
    padding = " " * 200_000
    padded_row = (f"{padding}a{padding}b{padding}", f"{padding}7{padding}")
    df = spark.createDataFrame([padded_row], "code string, cell string")
    assert df.select(cells.code("code"), cells.number("cell")).first() == (
        f"A{padding}B",
        7.0,
    )


def test_missing_csv_field_is_null(spark):
    df = spark.createDataFrame([("1, 2,3",), ("1",), (None,)], "cell string")
    assert [row[0] for row in df.select(cells.get_csv_field("cell", 1)).collect()] == [
        " 2",
        None,
        None,
    ]
