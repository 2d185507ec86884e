"""Command-line interface. Each job is a subcommand, and each parameter of a supported type is an option."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from txnrisk.functions.metrics import Costs
from txnrisk.plans import (
    benchmark,
    champion,
    preprocessing,
    profiling,
    serving,
    tracking,
    training,
    tuning,
)
from txnrisk.session import build_session
from txnrisk.streaming import alerts, requests

JOBS: dict[str, Callable] = {
    "load-csv": profiling.load_raw_csv,
    "load-keyless-csv": profiling.load_keyless_csv,
    "profile": profiling.profile_transactions,
    "preprocess": preprocessing.preprocess,
    "check-splits": preprocessing.check_splits,
    "train": training.train_model,
    "benchmark-small": benchmark.benchmark_small,
    "benchmark-full": benchmark.benchmark_full,
    "tune": tuning.tune_models,
    "refit": tuning.refit_best_trial,
    "recover-trials": tracking.recover_trials,
    "failures": tracking.report_failures,
    "leaderboard": tracking.write_leaderboard,
    "log-evaluations": tracking.log_evaluations,
    "finalize": champion.finalize_champion,
    "register": champion.register_champion,
    "model-info": champion.model_info,
    "versions": champion.list_versions,
    "raw-to-champion": champion.raw_to_champion,
    "score": serving.score_transactions,
    "score-csv": serving.score_csv,
    "score-uploads": serving.score_uploads,
    "score-pasted": serving.score_pasted,
    "answer-single": serving.answer_single_requests,
    "answer-batch": serving.answer_batch_requests,
    "answer-explain": serving.answer_explain_requests,
    "export-predictions": serving.export_test_predictions,
    "stream-requests": requests.score_request_stream,
    "stream-metrics": requests.monitor_request_stream,
    "stream-alerts": alerts.alert_stream,
}

_ARGPARSE_KWARGS_BY_TYPE = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": "store_true"},
    "Sequence[str]": {"nargs": "+"},
    "Costs": {"type": int, "nargs": 2, "metavar": ("MISSED_FRAUD", "FALSE_ALERT")},
}


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser from the jobs' signatures and docstrings."""
    parser = argparse.ArgumentParser(
        prog="txnrisk", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in inspect.signature(job).parameters.values():
            type_kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(
                parameter.annotation.removesuffix(" | None")
            )
            if type_kwargs is not None:
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    "--" + parameter.name.replace("_", "-"),
                    required=required,
                    default=argparse.SUPPRESS,
                    help=None if required else f"default: {parameter.default}",
                    **type_kwargs,
                )
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: Mapping[str, Callable] = JOBS,
) -> None:
    """Run the selected job, logging its reports to stderr."""
    options = vars(build_parser(jobs).parse_args(argv))
    if "costs" in options:
        options["costs"] = Costs(*options["costs"])
    logging.basicConfig(format="%(message)s")
    logging.getLogger("txnrisk").setLevel(logging.INFO)
    result = jobs[options.pop("job")](spark or build_session(), **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
