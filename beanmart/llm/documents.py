"""Document keys, and helpers for joining operator results back to the input rows."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit, nullif, xxhash64

# Composite document key: the id, plus a text hash that distinguishes different texts with the same id.
DOC_KEY_COLUMNS = ["id", "variant"]
NULL_ID_SENTINEL = 2**63 - 1

# The number of labelled examples is capped because their ids are broadcast.
MAX_EXAMPLES = 1_000_000


def key_columns(id_column: str, text_column: str) -> list[Column]:
    non_null_id = coalesce(F.col(id_column).cast("bigint"), lit(NULL_ID_SENTINEL))
    return [
        non_null_id.alias("id"),
        xxhash64(F.col(text_column).cast("string")).alias("variant"),
    ]


def original_id(key_id: Column | str) -> Column:
    """Convert a key's ``id`` back to the input id, mapping the sentinel to null."""
    return nullif(key_id, lit(NULL_ID_SENTINEL))


@dataclass(frozen=True)
class Documents:
    """Wraps an input DataFrame of documents. Operators work on ``texts`` to avoid column name collisions."""

    frame: DataFrame
    id_column: str = "doc_id"
    text_column: str = "text"

    @property
    def texts(self) -> DataFrame:
        """The key columns and ``text`` of every row."""
        return self._numbered_columns().select(*DOC_KEY_COLUMNS, "text")

    def with_results(
        self, results: DataFrame, new_columns: Mapping[str, Column]
    ) -> DataFrame:
        """Return the input rows with ``new_columns``, which may reference the key, ``text`` and ``results`` columns.

        ``results`` must have at most one row per key; its columns are null for unmatched documents.
        """
        return self._restore(
            self._numbered_columns().join(results, DOC_KEY_COLUMNS, "left"), new_columns
        )

    def one_row_each(self, keys: DataFrame) -> DataFrame:
        """Deduplicate the input by document key and return the rows that match ``keys``."""
        deduplicated = (
            self._numbered_columns().drop("text").dropDuplicates(DOC_KEY_COLUMNS)
        )
        return self._restore(deduplicated.join(keys, DOC_KEY_COLUMNS), {})

    def with_examples(
        self, labels: DataFrame, label: Column, max_examples: int
    ) -> DataFrame:
        """Return ``texts`` with a ``label`` for at most ``max_examples`` ids, sampled by hash, and null for the rest.

        Rows of ``labels`` with a null id or label are ignored. If an id has several labels, the maximum is used.
        """
        if not 0 < max_examples <= MAX_EXAMPLES:
            raise ValueError(f"max_examples must lie between 1 and {MAX_EXAMPLES}")
        valid_labels = labels.select(
            F.col(self.id_column).cast("bigint").alias("id"), label.alias("label")
        ).dropna()
        examples = (
            valid_labels.groupBy("id")
            .agg(F.max("label").alias("label"))
            .orderBy(xxhash64("id"), "id")
        )
        return self.texts.join(broadcast(examples.limit(max_examples)), "id", "left")

    def _numbered_columns(self) -> DataFrame:
        """Select the key, ``text``, and the input columns under positional aliases."""
        aliases = [f"column_{i}" for i in range(len(self.frame.columns))]
        text = F.col(self.text_column).cast("string")
        return self.frame.select(
            *key_columns(self.id_column, self.text_column), text, "*"
        ).toDF(*DOC_KEY_COLUMNS, "text", *aliases)

    def _restore(self, df: DataFrame, new_columns: Mapping[str, Column]) -> DataFrame:
        originals = [
            (name, F.col(f"column_{i}")) for i, name in enumerate(self.frame.columns)
        ]
        columns = [
            (name, col) for name, col in originals if name.lower() not in new_columns
        ] + list(new_columns.items())
        return df.select(*(col.alias(name) for name, col in columns))
