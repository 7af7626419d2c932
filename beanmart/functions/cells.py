"""Parsers for missing values, codes and numbers in the string columns of source files.

Each parser takes a column name and never raises on malformed input, regardless of ANSI mode.
A fast path handles the common format first, since it covers nearly all values and is much cheaper than full parsing.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode

# Strings that represent null in the source files. They are matched before trimming.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_MISSING_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
_TRIM_PATTERN = r"r'\A\p{IsWhite_Space}++|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z'"
_ASCII_PATTERN = r"r'\A[\p{ASCII}\p{IsWhite_Space}]*+\z'"
# Stricter than Spark's cast, which also accepts "10d", "0x1p3", "inf" and "nan".
_NUMBER_PATTERN = r"r'\A[ \t]*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+[ \t]*+\z'"


def _trim_sql(cell: str) -> str:
    return f"regexp_replace({cell}, {_TRIM_PATTERN}, '')"


def _cast_double_sql(cell: str) -> str:
    return f"cast({cell} AS double)"


def _digits_and_point_sql(cell: str) -> tuple[str, str]:
    """Build SQL for a number's mantissa digits and its decimal point position after applying the exponent."""
    # A failed cast is much slower than a regex match, so only cast when an exponent is present.
    exponent = f"if({cell} RLIKE '[eE]', try_cast(regexp_extract({cell}, '[eE]([-+0-9]+)') AS double), 0)"
    decimal_pos = f"least(greatest(length(regexp_extract({cell}, '^[^.0-9]*([0-9]*)')) + {exponent}, 0), length({cell}) + 20)"
    return f"regexp_replace({cell}, '[eE].*|[^0-9]', '')", f"cast({decimal_pos} AS int)"


def _integer_part_sql(cell: str, data_type: str) -> str:
    """Build SQL that truncates toward zero, using string operations to avoid rounding. Overflow yields null."""
    digits, decimal_pos = _digits_and_point_sql(cell)
    return f"try_cast(concat(if({_cast_double_sql(cell)} < 0, '-0', '0'), rpad({digits}, {decimal_pos}, '0')) AS {data_type})"


def is_missing(cell: str) -> Column:
    """Return true for nulls, empty strings and missing-value markers."""
    return F.expr(f"{cell} IS NULL OR {cell} IN ({_MISSING_MARKERS_SQL})")


def text(cell: str) -> Column:
    """Replace missing-value markers with null, leaving other values unchanged."""
    return F.expr(f"if({cell} IN ({_MISSING_MARKERS_SQL}), NULL, {cell})")


def code(cell: str) -> Column:
    """Normalize a code by trimming Unicode whitespace and uppercasing. Missing values become null.

    Whitespace-only input yields an empty string, which is a valid code. ``upper`` is used only for non-ASCII
    codes because its first call on each executor takes seconds to build Unicode tables.
    """
    return F.expr(rf"""CASE WHEN {cell} IN ({_MISSING_MARKERS_SQL}) THEN NULL
                  WHEN {cell} RLIKE r'\A[A-Z0-9]++\z' THEN {cell}
                  WHEN {cell} RLIKE {_ASCII_PATTERN}
                  THEN translate({_trim_sql(cell)}, '{ascii_lowercase}', '{ascii_uppercase}')
                  ELSE upper({_trim_sql(cell)}) END""")


def comparable_name(cell: str) -> Column:
    """Normalize a name by trimming Unicode whitespace and lowercasing. Accents are preserved."""
    return F.expr(f"lower({_trim_sql(cell)})")


def number(cell: str) -> Column:
    """Parse a finite double, or return null. Accepts `` 12 ``, ``.5`` and ``1e3``, but not ``1,000``."""
    return F.expr(
        rf"""CASE WHEN {cell} RLIKE r'\A[0-9]{{1,18}}+(?:\.[0-9]++)?+\z' THEN {_cast_double_sql(cell)}
                  WHEN {cell} RLIKE {_NUMBER_PATTERN} THEN if(abs({_cast_double_sql(cell)}) < double('inf'), {_cast_double_sql(cell)}, NULL)
             END"""
    )


def whole_number(cell: str) -> Column:
    """Parse an integral value such as ``2020.0`` as a 32-bit int; null if invalid, fractional or out of range.

    A four-byte string that casts to at least 1000 must be four digits, so typical years skip the regex.
    """
    digits, decimal_pos = _digits_and_point_sql(cell)
    return F.expr(
        f"""CASE WHEN octet_length({cell}) = 4 AND {cell} BETWEEN '1000' AND '9999' AND try_cast({cell} AS int) >= 1000
                 THEN cast({cell} AS int)
                 WHEN {cell} RLIKE {_NUMBER_PATTERN} AND substr({digits}, {decimal_pos} + 1) NOT RLIKE '[1-9]'
                 THEN {_integer_part_sql(cell, "int")}
            END"""
    )


def truncated_number(cell: str) -> Column:
    """Parse a bigint, truncating toward zero; null if the value is non-numeric or overflows 64 bits."""
    return F.expr(
        rf"""CASE WHEN {cell} RLIKE r'\A[0-9]{{1,18}}+\z' THEN cast({cell} AS bigint)
                  WHEN {cell} RLIKE {_NUMBER_PATTERN} THEN {_integer_part_sql(cell, "bigint")}
             END"""
    )


def get_csv_field(cell: str, index: int) -> Column:
    """Return the comma-separated field at the 0-based ``index``, or null if out of range."""
    return F.expr(f"get(split({cell}, ','), {index})")


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a generator so that it is evaluated only once per row.

    Spark inlines an expression into every filter on its result, including the null checks it infers for
    joins. A generator prevents this while still allowing predicate pushdown on other columns.
    """
    return explode(array(expr))
