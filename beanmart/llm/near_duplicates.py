"""Near-duplicate document detection using locality-sensitive hashing (LSH) over SetSketches of word shingles.

1. Compute a sketch for each document. Documents with identical shingle sets are deduplicated into one node.
2. Split the sketch registers into bands. Nodes that match on a band share a bucket.
3. Pair each node with the leader of each of its buckets, avoiding an all-pairs comparison. Filter the candidate
   pairs by the joint likelihood of their sketches, then verify the rest against the full shingle sets.
4. A bucket is resolved if all its non-leader members are in one connected component. Run an exact search on the
   non-leader members of the remaining buckets to find edges that do not involve the leader.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    substring,
    xxhash64,
)

from beanmart.llm.batches import (
    TokenizedTexts,
    mix64,
    get_bytes_and_offsets,
    iter_text_batches,
)
from beanmart.llm.documents import DOC_KEY_COLUMNS, Documents, original_id
from beanmart.llm.set_links import (
    find_connected_components,
    is_similar,
    find_cross_component_links,
    with_component,
)
from beanmart.llm.setsketch import REGISTER_TYPE, JointLikelihood, SetSketcher
from beanmart.operators.joins import splittable_key
from beanmart.runtime import scratch_space, scratch_table

REGISTERS_PER_BAND = 6

# Maximum probability that a pair exactly at the threshold shares no band. Determines the number of bands.
MAX_FALSE_NEGATIVE_RATE = 1e-6

# Reject a pair without exact verification only if its estimated similarity is over e**15 times as likely as the
# threshold (5.5 standard errors).
MAX_LOG_LIKELIHOOD_RATIO = 15.0


def near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group documents connected, directly or transitively, by a Jaccard similarity of at least ``threshold``.

    Each document is represented by its distinct shingles of ``shingle_words`` words, with ASCII letters lowercased.
    A shorter document has a single shingle containing all its words. Adds ``n_shingles``, ``component_id`` (the
    smallest id in the group) and ``kept`` (whether the row has that id).

    A text that is null or has no words has no shingles and matches nothing. Duplicate rows get identical results,
    so every copy of a kept row is marked as kept. If all ids in a group are null, its ``component_id`` is null.
    """
    documents = Documents(docs, id_column, text_column)
    result_columns = {
        "n_shingles": col("size"),
        "component_id": original_id("first.id"),
        "kept": col("first.id") == col("id"),
    }
    return documents.with_results(
        _find_duplicate_groups(documents.texts, threshold, shingle_words),
        result_columns,
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``near_duplicates`` group, with the smallest id, even if rows or ids are duplicated."""
    documents = Documents(docs, id_column, text_column)
    groups = _find_duplicate_groups(documents.texts, threshold, shingle_words)
    return documents.one_row_each(
        groups.filter(col("first") == struct(*DOC_KEY_COLUMNS)).select(*DOC_KEY_COLUMNS)
    )


def band_count(threshold: float) -> int:
    """Return the number of LSH bands needed to stay within ``MAX_FALSE_NEGATIVE_RATE`` for pairs at ``threshold``."""
    return (
        1
        if threshold == 1
        else math.ceil(
            math.log(MAX_FALSE_NEGATIVE_RATE)
            / math.log1p(-(threshold**REGISTERS_PER_BAND))
        )
    )


def _find_duplicate_groups(
    texts: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return each document's shingle set ``size`` and the key of the ``first`` document in its group."""
    if not 0.5 <= threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must lie between 0.5 and 1, and a shingle needs at least one word"
        )
    num_bands = band_count(threshold)
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    with scratch_space(texts.sparkSession) as save:
        sketches = save(
            _build_sketches(texts, shingle_words, num_bands * REGISTERS_PER_BAND)
        ).frame
        nodes = save(_deduplicate_sets(sketches)).frame
        followers = save(
            _assign_bucket_leaders(save(_find_shared_buckets(nodes, num_bands)).frame)
        ).frame
        shingle_sets = save(
            _build_candidate_sets(followers, nodes, texts, shingle_words)
        ).frame

        pairs = _filter_candidate_pairs(
            followers.select("node", "leader").distinct(), nodes, exact_threshold
        )
        edges = save(_verify_pairs(pairs, shingle_sets, exact_threshold)).frame
        components = save(find_connected_components(edges)).frame
        unresolved = save(
            shingle_sets.join(_find_unresolved_nodes(followers, components), "node")
        )
        if unresolved.rows:
            edges = edges.unionByName(
                find_cross_component_links(unresolved.frame, exact_threshold, save)
            )
            components = save(find_connected_components(edges)).frame
        return scratch_table(
            _assign_group_representatives(sketches, nodes, components)
        ).frame


def _shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    hashes = words.hashes()
    for start, end in pairwise(words.offsets.tolist()):
        shingles = hashes[start:end]
        for offset in range(1, min(shingle_words, end - start)):
            shingles = mix64(shingles[:-1]) + hashes[start + offset : end]
        shingles = np.sort(shingles)
        yield np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )


def _build_sketches(
    texts: DataFrame, shingle_words: int, register_count: int
) -> DataFrame:
    """Compute the ``size``, ``digest`` and sketch ``registers`` of each document's shingle set."""
    sketcher = SetSketcher(register_count)

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches):
            shingle_sets = list(_shingle_sets(batch["text"], shingle_words))
            columns = {
                "size": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "registers": [
                    sketcher.sketch(shingles).tobytes() for shingles in shingle_sets
                ],
            }
            yield pa.record_batch(
                {name: batch[name] for name in DOC_KEY_COLUMNS} | columns
            )

    return texts.mapInArrow(
        sketch_batches,
        "id bigint, variant bigint, size bigint, digest binary, registers binary",
    )


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct non-empty shingle set, with the key of its first document.

    Node ids are stable only after the result is materialized.
    """
    first_doc = F.min(struct(*DOC_KEY_COLUMNS, "size", "registers")).alias("first")
    distinct_sets = sketches.filter("size > 0").groupBy("digest").agg(first_doc)
    return distinct_sets.select(
        monotonically_increasing_id().alias("node"), "digest", "first.*"
    )


def _find_shared_buckets(nodes: DataFrame, num_bands: int) -> DataFrame:
    """Return one row per ``node`` and LSH ``bucket`` with the bucket size (``members``), excluding singletons."""
    band = col("band")
    band_bytes = REGISTERS_PER_BAND * REGISTER_TYPE.itemsize
    bucket = xxhash64(
        band, substring("registers", band * band_bytes + 1, band_bytes)
    ).alias("bucket")
    memberships = nodes.withColumn("band", explode(lit(list(range(num_bands))))).select(
        "node", bucket
    )
    bucket_sizes = (
        memberships.groupBy("bucket")
        .agg(count("*").alias("members"))
        .filter("members > 1")
    )
    return memberships.join(
        bucket_sizes.select(splittable_key("bucket", "bucket"), "members"), "bucket"
    )


def _assign_bucket_leaders(memberships: DataFrame) -> DataFrame:
    """Pair each non-leader ``node`` in a ``bucket`` with that bucket's ``leader``.

    The leader is the member with the most collisions across all its buckets. It is the closest to the centre of
    its duplicate cluster, and therefore the most likely to match the other members.
    """
    nodes = memberships.groupBy("node").agg(
        F.sum("members").alias("meets"), collect_list("bucket").alias("buckets")
    )
    candidates = nodes.select(
        explode("buckets").alias("bucket"), struct("meets", "node").alias("offer")
    )
    leaders = candidates.groupBy("bucket").agg(F.max("offer")["node"].alias("leader"))
    with_leaders = memberships.join(
        leaders.select(splittable_key("bucket", "bucket"), "leader"), "bucket"
    )
    return with_leaders.filter("node != leader").select("bucket", "node", "leader")


def _build_candidate_sets(
    followers: DataFrame, nodes: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute the shingle hashes (``elements``) of each ``node`` that shares a bucket."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches):
            shingle_sets = [
                shingles.view(np.int64)
                for shingles in _shingle_sets(batch["text"], shingle_words)
            ]
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "elements": pa.array(shingle_sets, pa.list_(pa.int64())),
                }
            )

    candidate_nodes = followers.select(
        explode(F.array("node", "leader")).alias("node")
    ).distinct()
    candidate_keys = nodes.join(candidate_nodes, "node", "left_semi").select(
        "node", *DOC_KEY_COLUMNS
    )
    return (
        texts.dropDuplicates(DOC_KEY_COLUMNS)
        .join(candidate_keys, DOC_KEY_COLUMNS)
        .mapInArrow(shingle_batches, "node bigint, elements array<bigint>")
    )


def _join_pair_details(pairs: DataFrame, details: DataFrame) -> DataFrame:
    """Join ``details`` to each pair's ``node`` and ``leader``, prefixing the leader's columns with ``leader_``."""
    leader_details = details.toDF(
        *("leader" if name == "node" else f"leader_{name}" for name in details.columns)
    )
    return pairs.join(details, "node").join(leader_details, "leader")


def _filter_candidate_pairs(
    pairs: DataFrame, nodes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep the pairs that could meet the threshold, based on their set sizes and sketches."""

    def filter_by_likelihood(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sketches = (
                get_bytes_and_offsets(batch[name])[0]
                for name in ("registers", "leader_registers")
            )
            registers = (
                sketch.view(REGISTER_TYPE).reshape(len(batch), -1)
                for sketch in sketches
            )
            likelihood = JointLikelihood(
                *registers, batch["size"].to_numpy(), batch["leader_size"].to_numpy()
            )
            estimate = likelihood.estimate()
            log_likelihood_ratio = likelihood.log_likelihood(
                estimate
            ) - likelihood.log_likelihood(float(threshold))
            is_candidate = (estimate >= float(threshold)) | (
                log_likelihood_ratio <= MAX_LOG_LIKELIHOOD_RATIO
            )
            yield batch.select(["node", "leader"]).filter(is_candidate)

    pair_sketches = _join_pair_details(pairs, nodes.select("node", "size", "registers"))
    size_filter = is_similar(
        least("size", "leader_size"), col("size"), col("leader_size"), threshold
    )
    return pair_sketches.filter(size_filter).mapInArrow(
        filter_by_likelihood, "node bigint, leader bigint"
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold, as edges from ``a`` to ``b``."""
    arrays = [
        array_intersect("elements", "leader_elements"),
        "elements",
        "leader_elements",
    ]
    is_match = is_similar(*(size(array).cast("bigint") for array in arrays), threshold)
    return (
        _join_pair_details(pairs, shingle_sets)
        .filter(is_match)
        .select(col("node").alias("a"), col("leader").alias("b"))
    )


def _find_unresolved_nodes(followers: DataFrame, components: DataFrame) -> DataFrame:
    """Return the ``node`` and ``component`` of each follower in a bucket whose followers span multiple components."""
    memberships = with_component(followers, components)
    buckets = memberships.groupBy("bucket").agg(
        (F.min("component") != F.max("component")).alias("is_mixed")
    )
    unresolved_buckets = buckets.filter("is_mixed").select(
        splittable_key("bucket", "bucket")
    )
    return (
        memberships.join(unresolved_buckets, "bucket", "left_semi")
        .select("node", "component")
        .distinct()
    )


def _assign_group_representatives(
    sketches: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    connected_nodes = nodes.select("node", *DOC_KEY_COLUMNS).join(components, "node")
    first_by_component = connected_nodes.groupBy("component").agg(
        F.min(struct(*DOC_KEY_COLUMNS)).alias("first")
    )
    first_by_node = components.join(
        first_by_component.select(splittable_key("component", "component"), "first"),
        "component",
    )
    representative = coalesce("first", struct(*DOC_KEY_COLUMNS)).alias("first")
    first_by_digest = nodes.join(first_by_node, "node", "left").select(
        "digest", representative
    )
    documents = sketches.select(*DOC_KEY_COLUMNS, "size", "digest").distinct()
    return documents.join(first_by_digest, "digest", "left").select(
        *DOC_KEY_COLUMNS, "size", representative
    )
