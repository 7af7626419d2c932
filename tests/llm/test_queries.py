"""Validate queries on the generated corpus against reference SQL, plain Python, or held-out labels."""

import html
import re
import shutil
import zlib
from hashlib import sha256
from statistics import mean

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from beanmart.crosscheck import SqlLibrary
from beanmart.llm import __main__ as command_line
from beanmart.llm import queries
from tests.comparing import assert_matches_sql, assert_rows
from tests.llm.test_mixing import assert_targets_met
from tests.llm.test_repeats import brute_force_spans


@pytest.fixture(scope="module")
def corpus(data_dir) -> str:
    return str(data_dir / "sf0.01")


def read_rows(directory, table_name: str) -> list[dict]:
    return pq.read_table(f"{directory}/{table_name}.parquet").to_pylist()


def with_labels(source_dir, labels: list[dict], output_dir) -> str:
    shutil.copy(f"{source_dir}/documents.parquet", output_dir)
    pq.write_table(pa.Table.from_pylist(labels), output_dir / "labels.parquet")
    return str(output_dir)


def is_held_out(label: dict) -> bool:
    return zlib.crc32(str(label["doc_id"]).encode()) % 5 == 0


def test_near_duplicate_groups(spark, corpus):
    assert_matches_sql(
        queries.near_duplicate_groups(spark, corpus),
        SqlLibrary()["near_duplicate_groups"],
        corpus,
    )


def test_quality_verdicts(spark, corpus):
    verdicts_df = queries.quality_verdicts(spark, corpus)
    assert_matches_sql(
        verdicts_df.drop("kept", "reasons"), SqlLibrary()["text_counts"], corpus
    )
    rows = {row.doc_id: row for row in verdicts_df.collect()}
    assert not any(row.kept and row.base_failed for row in rows.values())
    eligible_labels = [
        label
        for label in read_rows(corpus, "labels")
        if rows[label["doc_id"]].n_words >= 50
    ]
    assert (
        mean(
            rows[label["doc_id"]].kept == label["quality"] for label in eligible_labels
        )
        >= 0.98
    )


def test_repeated_passages(spark, generated_sources):
    docs = read_rows(generated_sources, "documents")
    expected = []
    for doc, spans in zip(
        docs,
        brute_force_spans([doc["text"] for doc in docs], 400, keep_first=False),
        strict=True,
    ):
        kept_bytes = bytearray(text := doc["text"].encode())
        for start, end in reversed(spans):
            del kept_bytes[start:end]
        bounds = [0, *(offset for span in spans for offset in span), len(text)]
        kept_text = "".join(
            text[bounds[i] : bounds[i + 1]].decode(errors="ignore")
            for i in range(0, len(bounds), 2)
        )
        sizes = len(text), len(text) - len(kept_bytes), len(spans)
        expected.append(
            (
                doc["doc_id"],
                *sizes,
                sha256(kept_bytes).hexdigest(),
                bool(spans),
                kept_text,
            )
        )
    assert_rows(queries.repeated_passages(spark, generated_sources), expected)


def test_repeated_passage_threshold_counts_bytes_not_words(spark, tmp_path):
    # Two synthetic 80-word passages, one of 399 bytes and one of 400.
    short, long = (" ".join(f"{letter}{i:03}" for i in range(80)) for letter in "sl")
    texts = [f"({short})", f"[{short}]", f"({long}.)", f"[{long}.]"]
    pq.write_table(
        pa.table({"doc_id": range(4), "text": texts}), tmp_path / "documents.parquet"
    )
    sizes_df = queries.repeated_passages(spark, str(tmp_path)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans"
    )
    assert_rows(
        sizes_df, [(0, 401, 0, 0), (1, 401, 0, 0), (2, 402, 400, 1), (3, 402, 400, 1)]
    )


def test_repeated_passages_flags_documents_and_returns_remaining_text(spark, tmp_path):
    # Synthetic texts. The accented letters share their first UTF-8 byte, so the match ends mid-character.
    shared, unique = (
        " ".join(f"{letter}{i:03}" for i in range(100)) for letter in "sü"
    )
    texts = [f"({shared}é)", f"[{shared}è]", shared, unique, "", None]
    pq.write_table(
        pa.table({"doc_id": range(6), "text": texts}), tmp_path / "documents.parquet"
    )
    result_df = queries.repeated_passages(spark, str(tmp_path)).select(
        "doc_id", "has_repeats", "kept_text"
    )
    deduplicated_rows = [(0, True, "()"), (1, True, "[]"), (2, True, "")]
    assert_rows(
        result_df,
        [*deduplicated_rows, (3, False, unique), (4, False, ""), (5, False, None)],
    )


def test_benchmark_contamination(spark, corpus):
    items = read_rows(corpus, "benchmark")
    expected = {
        doc["doc_id"]: [
            item["item_id"]
            for item in items
            if item["text"].upper() in doc["text"].upper()
        ]
        for doc in read_rows(corpus, "documents")
    }
    assert any(expected.values())
    assert {
        row.doc_id: row.item_ids
        for row in queries.benchmark_contamination(spark, corpus).collect()
    } == expected


def test_source_mix(spark, corpus):
    sources = sorted({doc["source"] for doc in read_rows(corpus, "documents")})
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}
    assert_targets_met(queries.source_mix(spark, corpus).collect(), weights, 1.5)


def test_document_licenses(spark, corpus):
    license_pattern = re.compile(
        "(licensed|released) under|all rights reserved", re.IGNORECASE
    )
    expected = {
        doc["doc_id"]
        for doc in read_rows(corpus, "documents")
        if license_pattern.search(doc["text"])
    }
    assert expected
    assert {
        row.doc_id
        for row in queries.document_licenses(spark, corpus).collect()
        if row.licenses
    } == expected


def test_page_texts_via_cli(spark, corpus, monkeypatch, tmp_path):
    def extract_article(page: str) -> str:
        return " ".join(
            html.unescape(
                re.sub("<[^>]*>", " ", re.search("(?s)<article>.*</article>", page)[0])
            ).split()
        )

    pages = read_rows(corpus, "pages")
    expected = [
        (page["page_id"], page["url"], text := extract_article(page["html"]), len(text))
        for page in pages
    ]
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(["page_texts", corpus, str(tmp_path / "texts")])
    assert_rows(spark.read.parquet(str(tmp_path / "texts")), expected)


def test_quality_sample_agrees_with_held_out_labels(spark, corpus, tmp_path):
    labels = read_rows(corpus, "labels")
    train_dir = with_labels(
        corpus, [label for label in labels if not is_held_out(label)], tmp_path
    )
    kept_by_id = {
        row.doc_id: row.kept
        for row in queries.quality_sample(spark, train_dir).collect()
    }
    assert (
        mean(
            kept_by_id[label["doc_id"]] == label["quality"]
            for label in labels
            if is_held_out(label)
        )
        >= 0.97
    )


def test_toxicity_agrees_with_held_out_labels(spark, data_dir):
    scores = {
        row.doc_id: row
        for row in queries.toxicity_scores(spark, str(data_dir / "sf0.1")).collect()
    }
    labels = read_rows(data_dir / "sf0.1", "labels")
    assert all(
        scores[label["doc_id"]].held_out == is_held_out(label) for label in labels
    )
    eval_pairs = [
        (label["toxic"], scores[label["doc_id"]].predicted)
        for label in labels
        if is_held_out(label)
    ]
    assert mean(predicted for toxic, predicted in eval_pairs if toxic) >= 0.9
    assert mean(predicted for toxic, predicted in eval_pairs if not toxic) <= 0.01


def test_held_out_labels_do_not_leak_into_toxicity_scores(spark, corpus, tmp_path):
    flipped_labels = [
        label | {"toxic": label["toxic"] ^ is_held_out(label)}
        for label in read_rows(corpus, "labels")
    ]
    flipped_dir = with_labels(corpus, flipped_labels, tmp_path)
    assert_rows(
        queries.toxicity_scores(spark, flipped_dir),
        queries.toxicity_scores(spark, corpus),
    )
