from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm.samples import (
    as_multiset,
    create_documents_df,
    edge_case_rows,
    generate_text,
)
from txnrisk.llm import arrays, fingerprints
from txnrisk.llm.fingerprints import (
    MAX_ENTROPY_LEVEL,
    WINDOW_BYTES,
    compare_digests,
    digest_texts,
    compute_entropy_levels,
)


@pytest.fixture(scope="module")
def ranks(spark):
    return fingerprints.compute_rarity_ranks(
        create_documents_df(
            spark, [(doc_id, generate_text(doc_id, 500)) for doc_id in range(40)]
        )
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([*range(40), *[0] * 40]), min_size=WINDOW_BYTES, max_size=120
    )
)
def test_rolling_entropy_matches_per_window_entropy(values):
    for start, level in enumerate(compute_entropy_levels(np.array(values, np.uint8))):
        probabilities = [
            count / WINDOW_BYTES
            for count in Counter(values[start : start + WINDOW_BYTES]).values()
        ]
        entropy = -sum(p * math.log(p, WINDOW_BYTES) for p in probabilities)
        assert level == pytest.approx(entropy * MAX_ENTROPY_LEVEL, abs=1.01)


def test_minimizers_match_brute_force_across_scan_batches():
    data = np.random.default_rng(0).integers(0, 40, 140_000).astype(np.uint8)
    offsets = np.array([0, 3, 3, 50, 65_600, len(data)])
    expected = Counter(
        (text_idx, start + int(data[start : start + 6].argmin()))
        for text_idx in range(5)
        for start in range(offsets[text_idx], offsets[text_idx + 1] - 8)
    )
    batches = arrays.find_minimizers(
        data,
        offsets,
        lambda chunk: chunk[:-3].astype(np.uint32) << 16,
        window=4,
        rivals=6,
    )
    assert {
        (text_idx, pos): count
        for batch in batches
        for text_idx, pos, _, count in zip(*batch, strict=True)
    } == expected


def test_rarity_ranks_follow_entropy_level_counts_over_full_corpus(spark):
    texts = [(text or "").encode() for _, text in edge_case_rows()]
    level_counts = Counter(
        level
        for text in texts
        for level in compute_entropy_levels(np.frombuffer(text, np.uint8)).tolist()
    )
    levels_by_rank = np.argsort(
        fingerprints.compute_rarity_ranks(create_documents_df(spark, edge_case_rows()))
    )
    assert [level_counts[level] for level in levels_by_rank] == sorted(
        level_counts[level] for level in range(MAX_ENTROPY_LEVEL + 1)
    )


@pytest.mark.parametrize("words", [200, 2000, 40_000])
def test_similarity_approximates_fraction_of_shared_text(ranks, words):
    text = generate_text(100, words)
    other = generate_text(101, words)
    edited_texts = [
        text[: len(text) * tenths // 10] + other[len(text) * tenths // 10 :]
        for tenths in (9, 6, 3, 0)
    ]
    original_digest, *edited_digests = digest_texts(
        pa.array([text, *edited_texts]), ranks
    )
    similarities = [
        compare_digests(original_digest, digest) for digest in edited_digests
    ]
    assert similarities == pytest.approx(
        [0.9, 0.6, 0.3, 0], abs=0.2
    ) and similarities == sorted(similarities, reverse=True)
    assert similarities[-1] < 0.03 and similarities == pytest.approx(
        [compare_digests(digest, original_digest) for digest in edited_digests]
    )


def test_digest_is_independent_of_other_rows(spark, ranks):
    rows = [*edge_case_rows(), (1, "short"), (2, "a" * 5000)]
    docs = fingerprints.with_fingerprints(create_documents_df(spark, rows), ranks)
    result_df = docs.select(
        "doc_id",
        "fingerprint",
        fingerprints.digest_similarity(col("fingerprint"), lit(None)),
    )
    assert as_multiset(result_df) == as_multiset(
        (doc_id, *digest_texts(pa.array([text or ""]), ranks), not text)
        for doc_id, text in rows
    )
    assert compare_digests(*digest_texts(pa.array(["short", "other"]), ranks)) == 0


def test_empty_input_returns_no_fingerprints(spark):
    assert (
        fingerprints.with_fingerprints(create_documents_df(spark, [])).collect() == []
    )
