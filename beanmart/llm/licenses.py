"""Rule-based licence detection using sentence matching.

Follows German, Manabe and Inoue, "A sentence-matching method for automatic license identification of source code
files" (2010): normalised sentences are mapped to IDs, and the ID sequence is matched against ordered rules. The
patterns and rules are compiled into a single Spark expression, so the scan needs no shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    concat,
    flatten,
    from_json,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from beanmart.llm.expressions import bind_once, null_to_empty, with_struct_fields
from beanmart.llm.license_rules import (
    CATEGORIES,
    KEYWORDS,
    LEGAL_SENTENCE_PATTERN,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

UNKNOWN = "unknown"

# A sentence ends at terminal punctuation (except after a few abbreviations) or at a blank line.
_SENTENCE_END_PATTERN = r"[.!?](?<!\b(?:v|ver|inc|ltd)\.)\s+|\n[ \t\r]*\n"


def scan_licenses(
    docs: DataFrame,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    keywords: Collection[str] = KEYWORDS,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add columns for the licences declared anywhere in each text, including in comments and across line breaks.

    - ``sentence_ids``: the IDs of the licence sentences in order, with ``unknown`` for unrecognised ones;
    - ``licenses``: the distinct licences with a matching rule, sorted;
    - ``unmatched_ids``: the IDs not matched by any rule, for manual review;
    - ``license_category``: the most restrictive category among the matched licences. If none matched, ``unknown``
      when there are licence sentences and ``none`` otherwise.

    Null or empty text yields empty arrays and the category ``none``. Rows are evaluated independently.
    """

    def extract_sentence_ids(text: Column) -> Column:
        candidates = F.filter(
            split(text, _SENTENCE_END_PATTERN),
            lambda sentence: _has_keyword(sentence, keywords),
        )
        phrase_ids = transform(
            transform(candidates, _normalise),
            lambda sentence: _find_phrase_ids(sentence, sentences),
        )
        return when(_has_keyword(text, keywords), flatten(phrase_ids)).otherwise(
            array()
        )

    sentence_ids = bind_once(lower(null_to_empty(text_column)), extract_sentence_ids)
    return with_struct_fields(
        docs, bind_once(sentence_ids, lambda ids: _apply_rules(ids, rules))
    )


def _has_keyword(text: Column, keywords: Collection[str]) -> Column:
    return reduce(or_, (text.contains(keyword) for keyword in keywords))


def _normalise(sentence: Column) -> Column:
    """Normalise a lowercase sentence to words separated by single spaces, padded with a space at each end."""
    respelled = replace(
        replace(sentence, lit("licenc"), lit("licens")), lit("©"), lit(" copyright ")
    )
    padded = concat(
        lit(" "), regexp_replace(respelled, r"(?<=\d)\+", " or later"), lit(" ")
    )
    return regexp_replace(padded, r"(?!(?<=\d)\.\d)[^\p{L}\d]+", " ")


def _find_phrase_ids(sentence: Column, sentences: Mapping[str, str]) -> Column:
    """Return the IDs of the known phrases in a sentence, ordered by position.

    A sentence can contain several phrases, because notices often omit the punctuation between them.
    """
    positions = [
        struct(
            regexp_instr(sentence, lit(f" (?:{pattern}) ")).alias("at"),
            lit(name).alias("name"),
        )
        for name, pattern in sentences.items()
    ]
    matched_ids = sort_array(
        F.filter(array(*positions), lambda position: position["at"] > 0)
    )["name"]
    is_legal_text = sentence.rlike(LEGAL_SENTENCE_PATTERN)
    return bind_once(
        matched_ids,
        lambda ids: when((size(ids) == 0) & is_legal_text, lit([UNKNOWN])).otherwise(
            ids
        ),
    )


def _apply_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Apply the rules in order to the IDs serialised as ``<first><second>``, removing each match from the string."""
    entries = [
        {
            "sequence": f"<{'><'.join(sequence)}>",
            "license": rule.license,
            "level": CATEGORIES.index(rule.category),
        }
        for rule in rules
        for sequence in rule.sequences()
    ]
    rules_schema = "array<struct<sequence: string, license: string, level: int>>"
    rules_array = when(
        size(sentence_ids) > 0, from_json(lit(json.dumps(entries)), rules_schema)
    ).otherwise(array())

    def apply_rule(acc: Column, entry: Column) -> Column:
        remaining = replace(acc["rest"], entry["sequence"], lit(" "))
        updated = struct(
            remaining.alias("rest"),
            concat(acc["matched"], array(entry)).alias("matched"),
        )
        return when(acc["rest"].contains(entry["sequence"]), updated).otherwise(acc)

    def build_result(acc: Column) -> Column:
        most_restrictive = get(
            lit(list(CATEGORIES)), array_max(acc["matched"]["level"])
        )
        category = coalesce(
            most_restrictive, when(size(sentence_ids) > 0, UNKNOWN), lit("none")
        )
        return struct(
            sort_array(array_distinct(acc["matched"]["license"])).alias("licenses"),
            category.alias("license_category"),
            sentence_ids.alias("sentence_ids"),
            regexp_extract_all(acc["rest"], lit("<([^>]+)>")).alias("unmatched_ids"),
        )

    serialised_ids = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    initial = struct(serialised_ids, array()).cast(
        f"struct<rest: string, matched: {rules_schema}>"
    )
    return aggregate(rules_array, initial, apply_rule, build_result)
