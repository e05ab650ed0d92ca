"""Command-line interface with one subcommand per job and job parameters exposed as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from propenso import banking
from propenso.operators.linear import LinearModel
from propenso.operators.profiles import Profile
from propenso.plans import (
    activity,
    boosted,
    deployment,
    diagnostics,
    end_to_end,
    evaluation,
    exploration,
    features,
    imported,
    journey,
    lifecycle,
    profiling,
    publishing,
    refresh,
    scorer_log,
    scoring,
    split,
    training,
)
from propenso.runtime import build_session, create_local_dataframe
from propenso.sources.warehouse import Warehouse
from propenso.streaming import monitoring, transactions
from propenso.streaming import scoring as live_scoring

PREVIEW_ROWS = 30


def show(warehouse: Warehouse, table: str) -> DataFrame:
    """Show the first rows of a table or view."""
    return warehouse.read(table)


def compact(warehouse: Warehouse, table: str) -> DataFrame:
    """Compact a table's appends and upserts into one version. Not safe with concurrent writers.

    Returns the directories whose data files are superseded. Do not delete their marker files.
    """
    target_table = warehouse.table(table)
    target_table.compact()
    return create_local_dataframe(
        warehouse.spark, zip(target_table.superseded()), "superseded string"
    )


JOBS: dict[str, Callable] = {
    "explore": exploration.describe_measures,
    "histograms": exploration.measure_histograms,
    "frequencies": exploration.code_frequencies,
    "estimate-medians": exploration.estimate_fill_values,
    "estimate-distinct": exploration.estimate_distinct_values,
    "check": exploration.check_integrity,
    "features": features.store_features,
    "details": features.detail_rows,
    "accounts": activity.describe_accounts,
    "load": refresh.apply_load,
    "refresh": refresh.refresh_by_year,
    "restate": refresh.restate,
    "backfill": refresh.backfill_year_ends,
    "merge-updates": refresh.merge_updates,
    "split": split.store_split,
    "extend-split": split.extend_split,
    "count-split": split.count_memberships,
    "compare-sides": split.compare_sides,
    "leakage": diagnostics.screen_leakage,
    "evidence": diagnostics.weigh_evidence,
    "collinearity": diagnostics.diagnose_collinearity,
    "dependencies": diagnostics.find_dependencies,
    "prune-inputs": diagnostics.prune_inputs,
    "select-inputs": diagnostics.select_inputs,
    "cross-validate": diagnostics.cross_validate,
    "train": training.train,
    "retrain": training.train_new_version,
    "introduce-version": lifecycle.introduce_version,
    "retrain-monthly": lifecycle.retrain_monthly,
    "train-by-state": training.fit_by_state,
    "evaluate": evaluation.evaluate,
    "evaluate-segments": evaluation.evaluate_segments,
    "evaluate-versions": evaluation.compare_versions,
    "lift": evaluation.lift_by_decile,
    "backtest": evaluation.backtest_prospects,
    "backtest-openings": evaluation.backtest_openings,
    "score": scoring.score,
    "prospects": scoring.best_prospects,
    "rank": scoring.rank_customers,
    "reasons": scoring.explain_predictions,
    "unscored": scoring.explain_unscored,
    "run-all": end_to_end.run_all,
    "publish": publishing.publish_tables,
    "release": publishing.release_features,
    "train-and-deploy": journey.train_and_deploy,
    "train-boosted": boosted.train_boosted,
    "tune-boosted": boosted.tune_boosted,
    "evaluate-file": imported.evaluate_file,
    "evaluate-uploads": imported.evaluate_uploads,
    "challenge": imported.challenge_champion,
    "deploy": deployment.deploy_file,
    "promote": deployment.promote_best,
    "inventory": imported.take_inventory,
    "reliance": imported.champion_reliance,
    "score-imported": imported.score_with_champion,
    "score-registry": imported.score_with_all,
    "judge-scorers": scorer_log.judge_scorers,
    "curves": scorer_log.threshold_curves,
    "separation": scorer_log.class_separation,
    "cut-offs": scorer_log.best_cut_offs,
    "calibration": scorer_log.check_calibration,
    "profile": profiling.record_training_profile,
    "shift": profiling.population_shift,
    "drift": profiling.monthly_drift,
    "prediction-drift": profiling.prediction_drift,
    "stream-transactions": transactions.ingest_transactions,
    "stream-activity": transactions.track_activity,
    "stream-predictions": live_scoring.keep_latest_predictions,
    "stream-history": live_scoring.record_prediction_history,
    "stream-quality": monitoring.track_daily_quality,
    "stream-profiles": monitoring.track_monthly_profiles,
    "show": show,
    "compact": compact,
}

# argparse settings by type annotation. Parameters of other types keep their defaults.
_ARGPARSE_KWARGS_BY_TYPE = {
    str: {"type": str},
    str | None: {"type": str},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    Sequence[str]: {"type": str, "nargs": "+"},
    Sequence[int] | None: {"type": int, "nargs": "+"},
    DataFrame: {"metavar": "TABLE"},
    LinearModel: {"metavar": "VERSION"},
    Profile: {"metavar": "MODEL"},
}

# DataFrames, models and profiles are passed by name and loaded from the warehouse.
_LOADERS_BY_TYPE = {
    DataFrame: Warehouse.read,
    LinearModel: scoring.stored_model,
    Profile: profiling.training_profile,
}
_DEFAULT_TABLE_NAMES = {
    "customers": banking.CUSTOMERS,
    "accounts": banking.ACCOUNTS,
    "transactions": banking.TRANSACTIONS,
    "features": banking.FEATURE_TABLE,
    "updates": banking.FEATURE_UPDATES,
    "openings": banking.CARD_OPENINGS,
    "split": banking.SPLIT_TABLE,
    "training_rows": banking.TRAIN_VIEW,
    "test_rows": banking.TEST_VIEW,
    "model": training.DEFAULT_VERSION,
    "baseline": training.MODEL_TABLE,
    "models": banking.LINEAR_MODELS,
    "registry": banking.MODEL_REGISTRY,
    "files": banking.MODEL_FILES,
    "scorer_log": banking.SCORER_LOG,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each entry in JOBS."""
    parser = argparse.ArgumentParser(
        prog="propenso",
        description="Card propensity jobs on Spark. @FILE reads arguments from a file, one a line.",
        fromfile_prefix_chars="@",
    )
    parser.add_argument(
        "--warehouse", required=True, help="folder for tables, views and reports"
    )
    parser.add_argument(
        "--sources", help="folder of input tables; by default Spark's catalog"
    )
    parser.add_argument(
        "--buckets",
        type=int,
        default=0,
        help="bucket the customer tables, to join them in place",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        for parameter in _get_cli_parameters(job):
            _add_option(subparser, parameter)
        subparser.add_argument("--schema", help="the part of the warehouse to work in")
        if inspect.signature(job).return_annotation is DataFrame:
            subparser.add_argument(
                "--save-as", metavar="TABLE", help="store the whole result"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print a preview of its result."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("propenso").setLevel(logging.INFO)
    spark = build_session(
        settings=dict(pair.partition("=")[::2] for pair in options["conf"])
    )
    warehouse = banking.open_bank_warehouse(
        spark, options["sources"], options["warehouse"], options["buckets"]
    )
    try:
        result = _run_job(
            JOBS[options["job"]], warehouse.in_schema(options["schema"]), options
        )
    except (LookupError, ValueError, AnalysisException) as exc:
        raise SystemExit(f"propenso: {exc}") from exc
    match result:
        case StreamingQuery() as query:
            query.awaitTermination()
        case DataFrame() as df:
            df.show(PREVIEW_ROWS, truncate=False)
        case split.StoredSplit(view_sizes=sizes):
            print(*(f"{view}: {size} rows" for view, size in sizes.items()), sep="\n")
        case boosted.ExportedModel(path=path):
            print(path)
        case Profile(num_rows=count):
            print(f"{count} rows profiled")


def _get_cli_parameters(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        p
        for p in parameters
        if p.annotation in _ARGPARSE_KWARGS_BY_TYPE and p.name != "schema"
    ]


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option = f"--{parameter.name.replace('_', '-')}"
    kwargs = _ARGPARSE_KWARGS_BY_TYPE[parameter.annotation]
    has_loader = parameter.annotation in _LOADERS_BY_TYPE
    default = _DEFAULT_TABLE_NAMES[parameter.name] if has_loader else parameter.default
    if default is parameter.empty:
        subparser.add_argument(option, required=True, **kwargs)
    else:
        subparser.add_argument(
            option, default=default, help="default: %(default)s", **kwargs
        )


def _run_job(job: Callable, warehouse: Warehouse, options: dict[str, Any]) -> Any:
    target_table = (
        warehouse.table(options["save_as"]) if options.get("save_as") else None
    )
    job_kwargs = (
        {"warehouse": warehouse}
        if "warehouse" in inspect.signature(job).parameters
        else {}
    )
    for parameter in _get_cli_parameters(job):
        value = options[parameter.name]
        loader = _LOADERS_BY_TYPE.get(parameter.annotation)
        job_kwargs[parameter.name] = loader(warehouse, value) if loader else value
    result = job(**job_kwargs)
    return target_table.replace(result) if target_table else result
