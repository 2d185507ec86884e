from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    read_table_rows,
)
from txnrisk.llm import language_model, ngram_tables, queries
from txnrisk.llm.language_model import RESERVED_MASS, COUNT_SCALE

IDS = st.sampled_from([0, 1, 2, 300, 2**24 - 2, 2**24 - 1, 2**24, 2**62 + 5, 2**63 - 1])


def tokens(text):
    return ["start", *(text or "").encode().lower().split(), "end"]


def build_reference_scorer(texts, order):
    """Build a dictionary-based Katz backoff scorer that computes each backoff weight from its definition."""
    counts_by_context = defaultdict(Counter)
    for words in map(tokens, texts):
        for pos in range(1, len(words)):
            for size in range(min(order, pos + 1)):
                counts_by_context[tuple(words[pos - size : pos])][words[pos]] += 1
    discounts = []
    for size in range(order):
        counts = [
            min(n, 7)
            for context, word_counts in counts_by_context.items()
            if len(context) == size
            for n in word_counts.values()
        ]
        discounts.append(
            language_model.good_turing_discounts(np.bincount(counts, minlength=8))
            / COUNT_SCALE
        )
    totals = {
        context: word_counts.total()
        for context, word_counts in counts_by_context.items()
    }

    @cache
    def backoff_weight(context):
        remaining_mass = 1 - math.fsum(
            probability(context, word) for word in counts_by_context[context]
        )
        lower_order_mass = (
            math.fsum(
                probability(context[1:], word) for word in counts_by_context[context]
            )
            if context
            else 0
        )
        return remaining_mass / (1 - lower_order_mass)

    def probability(context, word):
        if context not in totals:
            return probability(context[1:], word)
        if count := counts_by_context[context][word]:
            return (count - discounts[len(context)][min(count, 7)]) / totals[context]
        return backoff_weight(context) * (
            probability(context[1:], word) if context else 1
        )

    def score(text):
        words = tokens(text)
        contexts = (
            tuple(words[max(0, pos - order + 1) : pos]) for pos in range(1, len(words))
        )
        return sum(map(math.log10, map(probability, contexts, words[1:])))

    return score


@settings(deadline=None)
@given(st.lists(st.tuples(IDS, IDS, IDS, IDS), min_size=1, max_size=30))
def test_pack_round_trips_and_sort_keys_preserve_ngram_ordering(ngrams):
    matrix = np.array(sorted(ngrams)).T
    assert np.array_equal(ngram_tables.unpack(ngram_tables.pack(matrix)), matrix)
    ranks = np.unique(ngram_tables.sort_keys(np.array(ngrams).T), return_inverse=True)[
        1
    ]
    assert ranks.tolist() == [sorted(set(ngrams)).index(ngram) for ngram in ngrams]


def test_total_discount_equals_singleton_count():
    frequencies = np.array([0, 100_000, 30_000, 14_000, 8000, 5200, 3700, 20_000])
    discounts = language_model.good_turing_discounts(frequencies)
    assert frequencies[:6] @ discounts[:6] / COUNT_SCALE == pytest.approx(
        100_000, rel=1e-3
    )
    assert discounts[6:].tolist() == [RESERVED_MASS, RESERVED_MASS]


@pytest.mark.parametrize(("order", "fan_out"), [(1, 256), (5, 2)])
def test_sharded_batched_scoring_matches_reference_on_edge_cases(
    spark, monkeypatch, order, fan_out
):
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 5000)
    monkeypatch.setattr(language_model, "REQUEST_TOKENS", 3000)
    monkeypatch.setattr(ngram_tables, "MAX_FAN_OUT", fan_out)
    train_rows = [
        *((doc_id, generate_text(doc_id, 200, 300)) for doc_id in range(30)),
        *edge_case_rows(),
    ]
    eval_rows = [
        *train_rows,
        *((doc_id, generate_text(doc_id, 150, 9000)) for doc_id in range(100, 110)),
    ]
    actual = language_model.fit(
        create_documents_df(spark, train_rows), order, max_short_ids=100
    ).score(create_documents_df(spark, eval_rows))
    reference_scorer = build_reference_scorer([text for _, text in train_rows], order)
    expected = sorted(
        (str(doc_id), reference_scorer(text)) for doc_id, text in eval_rows
    )
    actual = sorted((str(row.doc_id), row.score) for row in actual.collect())
    assert actual == [
        (doc_id, pytest.approx(value, rel=1e-9)) for doc_id, value in expected
    ]


def test_conditional_probabilities_sum_to_one(spark):
    texts = ["a b c a b a", "b b a c", "a b c", "a b c", "c"] + ["d a b b"] * 9
    words = ["a", "b", "c", "d", "unknown"]
    contexts = ["", "d", "d a", "a b", "c c"]
    eval_texts = sorted(
        {f"{context} {word}".strip() for context in contexts for word in ["", *words]}
    )
    scored_df = language_model.fit(create_documents_df(spark, enumerate(texts))).score(
        create_documents_df(spark, enumerate(eval_texts)), True
    )
    token_scores = {
        eval_texts[row.doc_id]: row.token_scores for row in scored_df.collect()
    }
    for context in contexts:
        next_word_scores = [
            token_scores[f"{context} {word}".strip()][-2] for word in words
        ]
        assert math.fsum(
            10**log_prob for log_prob in [*next_word_scores, token_scores[context][-1]]
        ) == pytest.approx(1, abs=1e-12)


def test_model_fit_on_empty_corpus_has_no_known_tokens(spark):
    model = language_model.fit(create_documents_df(spark, []))
    assert model.score(create_documents_df(spark, [])).count() == 0
    assert [
        tuple(row)
        for row in model.score(create_documents_df(spark, [(1, "a b")])).collect()
    ] == [(1, 3, 0, 0.0, 0.0)]


def test_report_matches_reference(spark, small_dir):
    texts = dict(read_table_rows(small_dir, "documents", "doc_id", "text"))
    train_texts = [
        text
        for doc_id, text in texts.items()
        if zlib.crc32(str(doc_id).encode()) % 7 != 2
    ]
    counts = Counter(word for text in train_texts for word in tokens(text)[1:])
    reference_scorer = build_reference_scorer(train_texts, 3)
    total = counts.total()
    rows = queries.language_model_scores(spark, small_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        token_counts = [counts[word] for word in tokens(texts[row.doc_id])[1:]]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(token_counts),
            np.count_nonzero(token_counts),
            total,
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((n + 1) / (total + len(counts) + 1)) for n in token_counts)
        )
        assert row.score == pytest.approx(reference_scorer(texts[row.doc_id]), rel=1e-9)
    held_out = [row for row in rows if row.held_out]
    assert len(held_out) == len(texts) - len(train_texts)
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
