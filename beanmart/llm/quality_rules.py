"""Rule-based quality filtering: a table of thresholds, compiled into one Spark projection.

Most default thresholds follow the Gopher rules (Rae et al., "Scaling language models", 2021, appendix A).
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    lower,
    regexp_count,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from beanmart.llm.expressions import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    find_all,
    bind_once,
    null_to_empty,
    with_struct_fields,
)
from beanmart.llm.word_lists import STOP_WORDS

REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on the metric named by ``count``, or on its ratio to the metric named by ``per``."""

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def is_broken(self, counts: Column) -> Column:
        """Return a boolean column that is true where the rule is violated.

        Uses integer arithmetic to avoid rounding errors. A ratio of 0/0 never violates a rule.
        """

        def scaled_difference(bound: float) -> Column:
            ratio = Fraction(bound).limit_denominator(10**6)
            total = 1 if self.per is None else counts[self.per]
            return counts[self.count] * ratio.denominator - total * ratio.numerator

        below_min = (
            lit(False)
            if self.at_least is None
            else scaled_difference(self.at_least) < 0
        )
        return (
            below_min
            if self.at_most is None
            else below_min | (scaled_difference(self.at_most) > 0)
        )


DEFAULT_RULES = (
    QualityRule("too_short", "n_words", at_least=50),
    QualityRule("repeated_words", "n_repeat_words", per="n_words", at_most=0.5),
    QualityRule("word_length", "word_chars", per="n_words", at_least=3, at_most=10),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.1),
    QualityRule("few_letters", "n_letter_words", per="n_words", at_least=0.8),
    QualityRule("shouting", "n_capital_words", per="n_words", at_most=0.5),
    QualityRule("few_stop_words", "n_stop_words", per="n_words", at_least=0.04),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.3),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add quality metrics, the names of the ``failed_rules``, and ``kept`` (true if no rule failed).

    Words are split on ASCII whitespace and lines on line feeds. Rules can reference these metrics:

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points;
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``;
    - ``n_letter_words`` (containing a letter), ``n_capital_words`` (all uppercase) and ``n_stop_words``;
    - ``n_repeat_words``: words covered by a repeated trigram, including its first occurrence;
    - ``n_lines``: non-blank lines, and among these ``n_dup_lines`` (duplicates of an earlier line),
      ``n_bullet_lines`` and ``n_ellipsis_lines``.

    All metrics are 0 for a null or empty text. Rows are evaluated independently, so there is no shuffle.
    """

    def evaluate_rules(counts: Column) -> Column:
        rule_names = array(
            *(when(rule.is_broken(counts), rule.name) for rule in rules)
        ).cast("array<string>")
        failed_rules = array_compact(rule_names)
        return counts.withField("failed_rules", failed_rules).withField(
            "kept", size(failed_rules) == 0
        )

    text = null_to_empty(text_column)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = struct(
        find_all(text, WORD_PATTERN).alias("words"), lines.alias("lines")
    )
    counts = bind_once(
        tokenized,
        lambda fields: _counts(text, fields["words"], fields["lines"], stop_words),
    )
    return with_struct_fields(docs, bind_once(counts, evaluate_rules))


def _counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    def count_matches(values: Column, pattern: str) -> Column:
        return size(F.filter(values, lambda value: value.rlike(pattern)))

    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_letter_words": count_matches(words, r"\p{L}"),
        "n_capital_words": count_matches(words, r"^\P{L}*+\p{Lu}\P{Ll}*+$"),
        "n_stop_words": size(
            F.filter(words, lambda word: lower(word).isin(*sorted(stop_words)))
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": count_matches(lines, f"^[{WHITESPACE_CHARS}]*+[-*•‣◦▪]"),
        "n_ellipsis_lines": size(F.filter(lines, _ends_in_ellipsis)),
    }
    return struct(*(count.cast("bigint").alias(name) for name, count in counts.items()))


def _ends_in_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting the n-grams so that duplicates are adjacent."""

    def build_ngram(start: Column) -> Column:
        ngram = concat_ws(
            " ", *(get(words, start + offset) for offset in range(REPEAT_WINDOW))
        )
        return struct(ngram.alias("run"), start.alias("at"))

    def count_covered_words(ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (entry["run"] == get(ngrams, i - 1)["run"]) | (
                entry["run"] == get(ngrams, i + 1)["run"]
            )

        starts = F.filter(ngrams, is_duplicate)["at"]
        positions = transform(
            starts,
            lambda start: array(*(start + offset for offset in range(REPEAT_WINDOW))),
        )
        return size(array_distinct(flatten(positions)))

    last_start = size(words) - REPEAT_WINDOW
    return when(
        last_start > 0,
        bind_once(
            sort_array(transform(sequence(lit(0), last_start), build_ngram)),
            count_covered_words,
        ),
    ).otherwise(0)
