"""Tests for batch job outputs, error handling and recovery."""

from __future__ import annotations

import json
import shutil
import tempfile
import threading
import time
from dataclasses import dataclass, replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests.samples import (
    INF,
    NAN,
    collect_sorted_by_key,
    read_csv_report,
    generate_transaction_rows,
    write_rows,
)
from txnrisk import cli
from txnrisk.columns import INPUT_NAMES, RAW_NAMES
from txnrisk.models.base import Learner
from txnrisk.models.boosting import Boosting
from txnrisk.plans import champion, profiling, tracking
from txnrisk.session import create_local_df
from txnrisk.sources.raw_csv import read_processed_csv, read_raw_csv, write_raw_csv
from txnrisk.sources.registry import ModelRegistry
from txnrisk.sources.run_log import Run, RunLog, utc_now
from txnrisk.sources.tables import SCHEMAS, table_path

QUICK_BOOSTING = Boosting(6, 0.3, max_depth=2, class_weight="positive", reg_lambda=1.0)


@dataclass(frozen=True)
class FailingEstimator(Learner):
    def fit(self, train):
        raise RuntimeError("made-up failure")


def get_modification_times(directory: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


@pytest.fixture(scope="module")
def raw_path(spark, tmp_path_factory) -> str:
    rows = generate_transaction_rows(203)
    rows[0][5], rows[1][-1], rows[2][-1] = NAN, None, -1
    return write_rows(spark, tmp_path_factory.mktemp("raw"), "card_transactions", rows)


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rows = generate_transaction_rows(40)
    rows[0][2:9], rows[1][-1], rows[2][0] = (
        [None, NAN, INF, -INF, 5e-324, 1.7976931348623157e308, 0.1],
        None,
        2**63 - 1,
    )
    source_df = create_local_df(spark, rows, SCHEMAS["card_transactions"])
    write_raw_csv(source_df.repartition(3), str(tmp_path / "csv"))
    loaded_df = profiling.load_raw_csv(spark, str(tmp_path / "csv"))
    assert sorted(map(repr, loaded_df.collect())) == sorted(
        map(repr, source_df.drop("batch_id").collect())
    )


def test_missing_csv_or_invalid_header_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_raw_csv(spark, str(tmp_path / "absent"))
    valid_csv = (
        ",".join(["txn_id", *RAW_NAMES, "Class"]) + "\n" + ",".join(["1"] * 32) + "\n"
    )
    (tmp_path / "b.csv").write_text(valid_csv.replace("Amount", "Sum"))
    with pytest.raises(ValueError, match="Sum"):
        read_raw_csv(spark, str(tmp_path))
    (tmp_path / "a.csv").write_text(valid_csv)
    with pytest.raises(Exception, match="b.csv|Sum"):
        profiling.load_raw_csv(spark, str(tmp_path))


def test_keyless_csv_rows_are_indexed_across_partitions_and_aligned_with_labels(
    spark, tmp_path
):
    (tmp_path / "features").mkdir()
    for name, values in (("a.csv", range(100)), ("b.csv", range(100, 400))):
        pd.DataFrame(dict.fromkeys(INPUT_NAMES, values)).to_csv(
            tmp_path / "features" / name, index=False
        )
    pd.DataFrame({"Class": np.arange(399) % 7}).to_csv(
        tmp_path / "labels.csv", index=False
    )
    small_partition_session = spark.newSession()
    small_partition_session.conf.set("spark.sql.files.maxPartitionBytes", 9000)
    df = read_processed_csv(
        small_partition_session,
        str(tmp_path / "features"),
        str(tmp_path / "labels.csv"),
    )
    assert collect_sorted_by_key(df, "v1").tolist() == list(range(400))
    assert collect_sorted_by_key(df, "is_fraud").tolist() == [
        i % 7 for i in range(399)
    ] + [None]


def test_keyless_raw_csv_keeps_null_rows_and_reads_inline_or_separate_labels(
    spark, tmp_path
):
    def load(features_csv: str, labels_csv: str | None = None) -> list:
        work_dir = Path(tempfile.mkdtemp(dir=tmp_path))
        (work_dir / "features.csv").write_text(features_csv)
        (work_dir / "labels.csv").write_text(labels_csv or "")
        args = [
            "--features-path",
            str(work_dir / "features.csv"),
            "--output-path",
            str(work_dir / "rows"),
        ]
        args += ["--labels-path", str(work_dir / "labels.csv")] if labels_csv else []
        cli.main(["load-keyless-csv", *args], spark)
        return sorted(
            spark.read.parquet(str(work_dir / "rows"))
            .select("row_pos", "amount", "actual_class")
            .collect()
        )

    lines = [
        ",".join(RAW_NAMES),
        ",".join(["1"] * 30),
        "," * 29,
        ",".join(["-inf"] * 30),
        ",".join(["4"] * 30),
    ]
    text = "\n".join(lines)
    amounts = [(0, 1), (1, None), (2, -INF), (3, 4)]
    cases = [
        (load(text, 'Class\n\n""\n1\n'), [None, None, 1, None]),
        (load(text, "Class\n0\n1\n-1\n1\n0\n"), [0, 1, -1, 1]),
        (load("\n".join(f",{line}" for line in lines)), [None] * 4),
        (
            load(
                "\n".join(
                    f"{line},{label}"
                    for line, label in zip(lines, ["Class", 1, "", 0, 1])
                )
            ),
            [1, None, 0, 1],
        ),
    ]
    for rows, labels in cases:
        assert rows == [
            (*row, label) for row, label in zip(amounts, labels, strict=True)
        ]
    with pytest.raises(ValueError, match="V7"):
        load(text.replace("V7", "W7"))


def test_profile_reports_are_sorted_csv(spark, raw_path, tmp_path):
    profiling.profile_transactions(spark, raw_path, str(tmp_path))
    assert [
        row["is_fraud"] for row in read_csv_report(tmp_path / "class_distribution")
    ] == ["0", "1", "-1"]
    correlations = [
        float(row["pearson"]) for row in read_csv_report(tmp_path / "label_correlation")
    ]
    assert (
        correlations == sorted(correlations, reverse=True) and len(correlations) == 34
    )


def test_model_versions_are_sequential_immutable_and_published_atomically(
    spark, small_dir, raw_path, tmp_path, monkeypatch
):
    record_path = tmp_path / "record.json"
    registry = ModelRegistry(spark, str(tmp_path / "registry"))

    def register(model_path: str = small_dir) -> int:
        return champion.register_champion(
            spark,
            model_path,
            str(record_path),
            raw_path,
            registry.folder,
            str(tmp_path / "log"),
        )

    with pytest.raises(FileNotFoundError, match="record"):
        register()
    record_path.write_text(
        json.dumps(
            {"champion_model_name": "stored", "deployment_threshold": 0.3}, indent=2
        )
    )
    with pytest.raises(FileNotFoundError, match="model"):
        register(str(tmp_path))
    assert register() == 1
    v1_mtimes = get_modification_times(Path(registry.model_folder(1)))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(champion, "write_table", lambda *_: FailingEstimator().fit(None))
        register()
    assert registry.versions() == [1]
    assert register() == 2
    assert get_modification_times(
        Path(registry.model_folder(1))
    ) == v1_mtimes and registry.model_folder() == registry.model_folder(2)
    examples = (
        champion.describe_version(spark, registry.folder, 2).orderBy("txn_id").collect()
    )
    assert [(row.txn_id, row.deployment_threshold) for row in examples] == [
        (key, 0.3) for key in (3, 6, 9, 12, 15)
    ]


def test_evaluations_are_appended_to_run_log(spark, small_dir, tmp_path):
    log = RunLog(spark, str(tmp_path))
    log.record([Run("earlier", "run", utc_now(), {"a": 1}, {"b": 2.0})])
    existing_runs = log.runs().collect()
    metrics_pdf = tracking.log_evaluations(
        spark, table_path(small_dir, "model_scores"), log.folder
    ).toPandas()
    confusion_totals = (
        metrics_pdf[metrics_pdf.metric_name.str.endswith("tives")]
        .groupby(["model_name", "valid_rows"])
        .metric_value.sum()
    )
    assert [
        row_count for _, row_count in confusion_totals.index
    ] == confusion_totals.tolist()
    assert (
        log.runs().count()
        == 1 + metrics_pdf.run_id.nunique()
        == 1 + metrics_pdf.model_name.nunique()
    )
    assert log.runs().where("experiment = 'earlier'").collect() == existing_runs


def test_every_job_prints_help(capsys):
    for name in cli.JOBS:
        with pytest.raises(SystemExit):
            cli.build_parser().parse_args([name, "--help"])
        assert "-path" in capsys.readouterr().out or name == "check-splits"
