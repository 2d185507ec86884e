"""Streaming output matches batch output despite duplicate input, restarts and a mid-batch failure."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from tests.tables import assert_same_rows
from txnrisk.columns import INPUT_NAMES
from txnrisk.models.store import load_model
from txnrisk.operators import requests
from txnrisk.operators.monitoring import histogram_rows, aggregate_serving_metrics
from txnrisk.operators.scoring import predict
from txnrisk.queries import serving
from txnrisk.sources.tables import read_table, table_path
from txnrisk.streaming import alerts, runner
from txnrisk.streaming import requests as request_streams
from txnrisk.streaming.runner import read_micro_batches


@pytest.fixture
def replay(spark, small_dir, tmp_path, monkeypatch) -> Callable:
    """Return a runner that fails a job between writing and committing its second micro-batch, then restarts it."""

    def run(job: Callable, table_name: str, slices: list[slice]) -> str:
        source_dir, output_dir, checkpoint_dir = (
            str(tmp_path / name) for name in ("source", "output", "progress")
        )
        Path(source_dir).mkdir()
        table = pq.read_table(table_path(small_dir, table_name))

        def start_failing_stream(df, write_batch, *args):
            def write_then_fail(batch_df, batch_id):
                write_batch(batch_df, batch_id)
                if batch_id == 1:
                    raise RuntimeError("made-up stop")

            return runner.start_stream(df, write_then_fail, *args)

        for file_index, row_slice in enumerate(slices[:-1]):
            pq.write_table(table[row_slice], f"{source_dir}/{file_index}.parquet")
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up stop"
        ):
            patch.setattr(f"{job.__module__}.start_stream", start_failing_stream)
            job(
                spark,
                source_dir,
                small_dir,
                output_dir,
                checkpoint_dir,
                files_per_batch=1,
            ).awaitTermination()
        pq.write_table(table[slices[-1]], f"{source_dir}/last.parquet")
        job(spark, source_dir, small_dir, output_dir, checkpoint_dir).awaitTermination()
        return output_dir

    return run


OVERLAPPING_SLICES = [slice(40, None), slice(20, 60), slice(0, 50)]


def validated_requests(spark, data_dir: str):
    requests_df = read_table(spark, data_dir, "api_requests")
    return requests.validate(
        requests.deduplicate_requests(
            requests_df, [requests.PREDICT, requests.PREDICT_BATCH]
        )
    )


def batch_predictions(spark, data_dir: str):
    return predict(
        requests.accepted_items(validated_requests(spark, data_dir)),
        load_model(spark, data_dir),
    )


def test_each_request_is_scored_or_rejected_exactly_once(spark, small_dir, replay):
    output_dir = replay(
        request_streams.score_request_stream, "api_requests", OVERLAPPING_SLICES
    )
    predictions_df = read_micro_batches(spark, output_dir, "predictions")
    assert_same_rows(
        predictions_df.toArrow(),
        batch_predictions(spark, small_dir).select(*predictions_df.columns).toArrow(),
    )
    rejected_df = requests.rejected_requests(validated_requests(spark, small_dir))
    assert_same_rows(
        read_micro_batches(spark, output_dir, "rejected").toArrow(),
        rejected_df.toArrow(),
    )


def test_totals_count_each_prediction_exactly_once(spark, small_dir, replay):
    output_dir = replay(
        request_streams.monitor_request_stream, "api_requests", OVERLAPPING_SLICES
    )
    expected_df = histogram_rows(
        aggregate_serving_metrics(
            batch_predictions(spark, small_dir), ["replica_name"]
        ),
        ["replica_name"],
    )
    assert_same_rows(
        request_streams.read_latest_totals(spark, output_dir).toArrow(),
        expected_df.toArrow(),
    )


def test_each_flagged_transaction_emits_one_alert_with_top_contributions(
    spark, small_dir, replay
):
    output_dir = replay(
        alerts.alert_stream,
        "card_transactions",
        [slice(600, None), slice(0, 300), slice(300, 600)],
    )
    scored_df = serving.score_transactions(spark, small_dir)
    flagged_df = scored_df.filter(col("prediction") == 1).join(
        serving.feature_contributions(spark, small_dir), "txn_id"
    )
    actual = read_micro_batches(spark, output_dir, "alerts").orderBy("txn_id").collect()
    assert actual
    for alert, row in zip(actual, flagged_df.orderBy("txn_id").collect(), strict=True):
        top_indices = np.argsort(-np.abs(row.contributions), kind="stable")[:8]
        assert alert[:4] == (
            row.txn_id,
            row.batch_id,
            row.fraud_probability,
            row.risk_level,
        )
        assert alert.reason_features == [INPUT_NAMES[index] for index in top_indices]
        assert alert.reason_contributions == [
            row.contributions[index] for index in top_indices
        ]
    assert (
        read_micro_batches(spark, output_dir, "set_aside").count()
        == scored_df.filter("status = 'incomplete'").count()
    )
