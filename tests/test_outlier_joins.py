"""Transaction-level tables use shuffle joins regardless of Spark's size estimates."""

from __future__ import annotations

from tests.samples import generate_classification_data, create_features_df
from txnrisk.models import neighbors
from txnrisk.models.training import TrainingSet
from txnrisk.session import materialize


def test_density_and_outlier_factor_joins_are_not_broadcast(spark, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        neighbors, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    features_df = create_features_df(spark, *generate_classification_data(300))
    scored_df = (
        neighbors.LocalOutlierFactor(5)
        .fit(TrainingSet(features_df))
        .transform(features_df)
    )
    assert len(scored_df.collect()) == 300
    plans = "\n".join(
        df._jdf.queryExecution().executedPlan().toString()
        for df in (*captured_dfs, scored_df)
    )
    assert "BroadcastHashJoin [txn_id#" not in plans
