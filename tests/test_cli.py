"""Tests for the command-line interface."""

import pytest

from propenso import cli
from propenso.banking import (
    PREDICTIONS,
    SNAPSHOT,
    SNAPSHOT_SPLIT,
    TARGET,
    FEATURE_UPDATES,
    open_bank_warehouse,
)
from propenso.plans.refresh import get_latest_updates
from propenso.plans.scoring import stored_model
from propenso.plans.training import DEFAULT_VERSION, MODEL_TABLE
from propenso.queries.features_sql import CUSTOMER_FEATURES
from propenso.streaming.scoring import LATEST_PREDICTIONS
from tests.support.compare import assert_matches_sql, assert_rows

# Commands whose only inputs are tables, models and profiles referenced by name.
ANALYSIS_COMMANDS = (
    """check details accounts count-split compare-sides leakage evidence collinearity
    dependencies prune-inputs select-inputs cross-validate train-by-state evaluate-versions backtest
    rank reasons unscored challenge inventory reliance score-registry curves separation cut-offs
    calibration shift prediction-drift""".split()
)


@pytest.fixture(scope="module")
def cards(spark, regular, tmp_path_factory):
    """Run the full pipeline in the `cards` schema and return its warehouse and a CLI runner."""
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))

    def run_cli(*args):
        cli.main(
            [
                "--warehouse",
                warehouse_dir,
                "--sources",
                regular,
                *args,
                "--schema",
                "cards",
            ]
        )

    run_cli("run-all")
    return (
        open_bank_warehouse(spark, regular, warehouse_dir).in_schema("cards"),
        run_cli,
    )


@pytest.mark.parametrize("job", ANALYSIS_COMMANDS)
def test_analysis_commands_resolve_default_input_names(cards, job):
    bank, run_cli = cards
    run_cli(job, "--save-as", f"{job}-result")
    assert bank.has_table(f"{job}-result")


def test_threshold_option_controls_predicted_classes(cards):
    bank, run_cli = cards
    run_cli("score", "--threshold", "0.8")
    assert (
        bank.read(PREDICTIONS).filter(f"{TARGET} != int(probability >= 0.8)").isEmpty()
    )
    run_cli("evaluate", "--threshold", "0")
    assert bank.reports(MODEL_TABLE).read_json("metrics.json")["Recall"] == "1.00"


def test_load_is_idempotent(cards, regular):
    bank, run_cli = cards
    for _ in range(2):
        run_cli("load", "--load", "20250701", "--features", "running")
    features_df = bank.read("running").drop(
        "last_load", "last_posted_at", "running_sums"
    )
    assert_matches_sql(features_df, regular, CUSTOMER_FEATURES)


def test_stream_scores_with_stored_model(cards):
    bank, run_cli = cards
    run_cli("stream-predictions", "--model-version", DEFAULT_VERSION)
    model = stored_model(bank, DEFAULT_VERSION)
    keep_cols = ["cust_id", "update_id", "computed_at"]
    expected_df = model.score(
        get_latest_updates(bank.read(FEATURE_UPDATES)), keep_cols, keep_unscored=True
    )
    assert_rows(bank.read(LATEST_PREDICTIONS), expected_df.collect())


def test_commands_use_outputs_of_earlier_commands(spark, tiny, tmp_path, capsys):
    def run_cli(*args):
        cli.main(["--warehouse", str(tmp_path), "--sources", tiny, *args])
        return capsys.readouterr().out

    assert "bank_features_train_v" in run_cli(
        "split", "--features", SNAPSHOT, "--exact"
    )
    assert "age_bins" in run_cli("train", "--inputs", "age_bins", "sv_acct_ind")
    assert "f1_score" in run_cli("evaluate")
    assert "psi" in run_cli("drift")
    assert "mcfadden_r2" in run_cli("show", "--table", f"{MODEL_TABLE}_rpt")
    assert "cumulative_capture" in run_cli("lift")
    assert "female_ind" in run_cli(
        "evaluate-segments", "--by", "state_code", "female_ind"
    )
    run_cli(
        "prospects", "--features", SNAPSHOT, "--per-state", "1", "--save-as", "calls"
    )
    assert (
        open_bank_warehouse(spark, tiny, str(tmp_path))
        .read("calls")
        .filter("place = 1")
        .count()
        >= 7
    )
    with pytest.raises(SystemExit, match="model version unknown is not stored"):
        run_cli("score", "--model-version", "unknown")


def test_published_tables_are_available_to_later_commands(
    spark, tiny, tmp_path, capsys
):
    def run_cli(*args):
        cli.main(
            [
                "--warehouse",
                str(tmp_path),
                "--sources",
                tiny,
                *args,
                "--schema",
                "shared",
            ]
        )
        return capsys.readouterr().out

    assert "`shared`.`bank_predictions`" in run_cli(
        "publish", "--features", SNAPSHOT, "--split", SNAPSHOT_SPLIT
    )
    assert "v2-trial" in run_cli(
        "introduce-version", "--version", "v2-trial", "--inputs", "age_bins"
    )
    assert "lift" in run_cli(
        "backtest-openings", "--since", "2025-01-01", "--model", "v2"
    )
    stored_df = (
        open_bank_warehouse(spark, tiny, str(tmp_path))
        .in_schema("shared")
        .read(PREDICTIONS)
    )
    assert_rows(spark.newSession().table(f"shared.{PREDICTIONS}"), stored_df.collect())


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_command_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"])
    assert f"propenso {job}" in capsys.readouterr().out


@pytest.mark.parametrize("job", ["train-boosted", "tune-boosted"])
def test_boosting_partitions_argument_is_optional(job):
    parser = cli.build_parser()
    args = ["--warehouse", "unused", job]
    assert parser.parse_args(args).partitions is None
    assert parser.parse_args([*args, "--partitions", "7"]).partitions == 7
