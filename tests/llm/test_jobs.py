from __future__ import annotations

import os

from txnrisk import cli
from txnrisk.llm.jobs import JOBS
from txnrisk.session import run_concurrently
from txnrisk.sources.tables import table_path


def test_all_jobs_run_from_cli(spark, small_dir, tmp_path):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    job_args = {
        "drop-toxic": [
            "--labels-path",
            table_path(small_dir, "labels"),
            "--categories",
            "toxic",
        ],
        "decontaminate": ["--benchmark-path", table_path(small_dir, "benchmark")],
        "fingerprint": ["--ranks-path", str(tmp_path / "ranks.json")],
        "score-text": [
            "--training-path",
            table_path(small_dir, "documents"),
            "--order",
            "2",
        ],
        "pack": [
            "--tokenizer-path",
            tokenizer_path,
            "--end-id",
            "50256",
            "--capacity",
            "512",
        ],
    }

    def run_and_get_row_delta(job: str) -> int:
        input_path = table_path(
            small_dir, "pages" if job == "extract-text" else "documents"
        )
        output_path = str(tmp_path / job)
        cli.main(
            [
                job,
                "--input-path",
                input_path,
                "--output-path",
                output_path,
                *job_args.get(job, []),
            ],
            spark,
            JOBS,
        )
        return (
            spark.read.parquet(output_path).count()
            - spark.read.parquet(input_path).count()
        )

    row_deltas = dict(
        zip(
            JOBS,
            run_concurrently(spark, run_and_get_row_delta, list(JOBS)),
            strict=True,
        )
    )
    assert [job for job in JOBS if row_deltas[job] < 0] == [
        "drop-toxic",
        "drop-near-duplicates",
        "decontaminate",
    ]
    assert [job for job in JOBS if row_deltas[job] > 0] == ["pack"]
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )
