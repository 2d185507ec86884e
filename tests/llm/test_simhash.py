from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, explode, lit, when

from tests.llm.samples import (
    as_multiset,
    create_documents_df,
    edge_case_rows,
    generate_text,
    read_table_rows,
)
from txnrisk.llm import queries, simhash
from txnrisk.llm.components import connected_components
from txnrisk.llm.corpus import salted_join
from txnrisk.session import create_local_df


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_components(rows):
    """Return each row's ID, fingerprint and component ID (the smallest reachable ID) by comparing all pairs."""
    fingerprints = np.array(
        [reference_fingerprint(text) for _, text in rows], np.uint64
    )
    reachable = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3
    while not np.array_equal(next_reachable := reachable @ reachable, reachable):
        reachable = next_reachable
    return [
        (
            doc_id,
            f"{fingerprint:016x}",
            min({rows[i][0] for i in np.flatnonzero(connected)} - {None}, default=None),
        )
        for (doc_id, _), fingerprint, connected in zip(
            rows, fingerprints, reachable, strict=True
        )
    ]


def collect_components(spark, rows, **options):
    groups_df = simhash.near_duplicate_groups(
        create_documents_df(spark, rows), **options
    )
    return as_multiset(
        groups_df.select("doc_id", simhash.as_hex(col("fingerprint")), "component_id")
    )


def generate_near_duplicates(count):
    rng = random.Random(1)
    base_words = generate_text(1, 400).split()
    return [
        (n, " ".join(f"x{n}" if rng.random() < 0.004 else word for word in base_words))
        for n in range(count)
    ]


@pytest.mark.parametrize("free_bits", [-1, 0b1011_0100, -(1 << 63) | 0xF0F0F])
def test_any_three_free_bits_are_cleared_by_some_mask(free_bits):
    masks = simhash.covering_masks(free_bits, 3)
    assert len(masks) <= 15 and all(
        mask | free_bits == -1 and mask & free_bits for mask in masks
    )
    for bits in combinations(
        [1 << bit for bit in range(64) if free_bits >> bit & 1], 3
    ):
        assert any(not mask & sum(bits) for mask in masks)


@pytest.mark.parametrize("bucket_size", [1, 1024])
def test_groups_match_brute_force_regardless_of_bucket_size(spark, bucket_size):
    rows = [
        *generate_near_duplicates(250),
        (300, "one two"),
        (301, "ONE  two"),
        *edge_case_rows(),
    ]
    assert collect_components(spark, rows, bucket_size=bucket_size) == as_multiset(
        brute_force_components(rows)
    )


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    rows = [*generate_near_duplicates(20), *edge_case_rows()]
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    expected = {
        row
        for row, (doc_id, _, component_id) in zip(
            rows, brute_force_components(rows), strict=True
        )
        if doc_id == component_id
    }
    assert deduplicated_df.columns == docs_df.columns and as_multiset(
        deduplicated_df
    ) == as_multiset(create_documents_df(spark, expected))


def test_empty_input_has_no_groups(spark):
    assert collect_components(spark, []) == as_multiset([])


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(2).sample(range(-100, 100), 120)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((1000, spoke) for spoke in range(500, 900)),
        (2000, 2001),
    ]
    roots = dict(
        connected_components(
            create_local_df(spark, edges, "node long, root long")
        ).collect()
    )
    expected = (
        dict.fromkeys(chain, min(chain))
        | dict.fromkeys([*range(500, 900), 1000], 500)
        | {2001: 2000}
    )
    assert roots == {node: root for node, root in expected.items() if node != root}


def test_salted_join_matches_unsalted_join(spark):
    skewed_df = spark.range(300).withColumn(
        "key", when(col("id") % 3 == 0, 7).otherwise(col("id"))
    )
    lookup_df = spark.range(0, 300, 7).select(
        col("id").alias("key"), explode(lit([1, 2])).alias("value")
    )
    for how in ("inner", "left"):
        assert as_multiset(
            salted_join(skewed_df, lookup_df, ["key"], ["id"], how)
        ) == as_multiset(skewed_df.join(lookup_df, "key", how))


def test_near_duplicates_query_matches_brute_force(spark, small_dir):
    expected = brute_force_components(
        read_table_rows(small_dir, "documents", "doc_id", "text")
    )
    assert as_multiset(queries.near_duplicates(spark, small_dir)) == as_multiset(
        expected
    )
