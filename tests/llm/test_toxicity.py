"""Tests for the toxicity classifier chain. All insults and threats are synthetic test data."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.samples import (
    as_multiset,
    create_documents_df,
    edge_case_rows,
    generate_text,
)
from txnrisk.llm import queries, toxicity
from txnrisk.session import create_local_df

INSULTS = ["dolt", "oaf", "Nincompoop", "TÖLPEL"]
THREATS = ["smite", "vanquish"]
CATEGORIES = ("insult", "threat", "toxic")
LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"


def generate_labelled_documents(count, seed):
    rng = random.Random(seed)
    for doc_id in range(count):
        is_insult = rng.random() < 0.2
        is_threat = rng.random() < 0.1
        words = (
            generate_text(seed + doc_id, 60).split()
            + rng.sample(INSULTS, 2 * is_insult)
            + rng.sample(THREATS, is_threat)
        )
        rng.shuffle(words)
        yield (doc_id, " ".join(words)), (
            doc_id,
            int(is_insult),
            int(is_threat),
            int(is_insult or is_threat),
        )


@pytest.fixture(scope="module")
def chain(spark):
    rows, labels = zip(*generate_labelled_documents(600, 0), strict=True)
    edge_case_labels = [
        (None, 1, 1, 1),
        (9000, None, None, None),
        (9001, 0, 7, None),
        labels[0],
        (77777, 1, 1, 1),
    ]
    docs_df = create_documents_df(spark, [*rows, *edge_case_rows()])
    return toxicity.fit_chain(
        docs_df,
        create_local_df(spark, [*labels, *edge_case_labels], LABELS_SCHEMA),
        CATEGORIES,
    )


def test_per_category_accuracy_on_unseen_texts(chain):
    rows, labels = zip(*generate_labelled_documents(300, 5000), strict=True)
    predicted = chain.probabilities(pa.array([text for _, text in rows])) >= 0.5
    assert (predicted == np.array(labels)[:, 1:]).mean(axis=0).min() >= 0.99


def test_last_classifier_uses_earlier_probabilities(chain):
    assert [len(link.chain_weights) for link in chain.links] == [1, 2, 3]
    assert (chain.links[-1].chain_weights[1:] > 1).all()


def test_out_of_fold_training_prevents_label_leakage(spark):
    # Both labels share the same random value, so the first model can only fit it by memorising the training data.
    random_labels = [random.Random(seed).randrange(2) for seed in range(300)]
    vocabulary = [f"w{i}" for i in range(20_000)]
    docs_df = create_documents_df(
        spark,
        [
            (n, " ".join(random.Random(1000 + n).sample(vocabulary, 3000)))
            for n in range(300)
        ],
    )
    labels_df = create_local_df(
        spark,
        [(n, label, label) for n, label in enumerate(random_labels)],
        "doc_id long, first int, second int",
    )
    model = toxicity.fit_chain(docs_df, labels_df, ["first", "second"])
    train_predictions = (
        model.probabilities(docs_df.toArrow()["text"].combine_chunks())[:, 0] >= 0.5
    )
    assert (train_predictions == random_labels).mean() > 0.7 and abs(
        model.links[1].chain_weights[1]
    ) < 4


def test_drop_toxic_removes_only_toxic_rows_regardless_of_length(spark, chain):
    toxic_rows = [(1, generate_text(1, 20_000) + " “Dolt”, tölpel!"), (None, "smite")]
    filtered_df = chain.drop_toxic(
        create_documents_df(spark, [*toxic_rows, *edge_case_rows()]),
        ["insult", "threat"],
    )
    assert as_multiset(filtered_df) == as_multiset(
        create_documents_df(spark, edge_case_rows())
    )


def test_chain_fitted_without_labels_drops_no_rows(spark):
    docs_df = create_documents_df(spark, edge_case_rows())
    untrained = toxicity.fit_chain(
        docs_df, create_local_df(spark, [], LABELS_SCHEMA), CATEGORIES
    )
    assert untrained.drop_toxic(docs_df, CATEGORIES).count() == docs_df.count()
    assert untrained.score(create_documents_df(spark, [])).collect() == []


def test_holdout_accuracy_on_labelled_documents(spark, data_dir):
    docs_df, labels_df = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_holdout = col("doc_id") % 4 == 0
    model = toxicity.fit_chain(
        docs_df, labels_df.filter(~is_holdout), queries.LABEL_CHAIN
    )
    scored_df = model.score(docs_df).join(labels_df.filter(is_holdout), "doc_id")
    confusion_counts = as_multiset(
        scored_df.select(
            "toxic", toxicity.any_meets_threshold(col("probabilities"), ["toxic"])
        )
    )
    assert (
        confusion_counts[0, True] == 0
        and confusion_counts[1, True] > confusion_counts[1, False]
    )


def test_toxicity_scores_returns_one_prediction_per_document(spark, small_dir):
    rows = queries.toxicity_scores(spark, small_dir).collect()
    assert as_multiset(row[:1] for row in rows) == as_multiset(
        queries.read_table(spark, small_dir, "documents").select("doc_id")
    )
    assert all(row.toxic == (row.toxic_probability >= 0.5) for row in rows)
