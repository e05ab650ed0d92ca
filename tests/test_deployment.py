"""Tests for model deployment and promotion, using synthetic models and customers."""

import json
import math
from datetime import datetime

import pytest

from propenso.banking import (
    MODEL_INPUTS,
    MODEL_REGISTRY,
    SNAPSHOT,
    TARGET,
    MODEL_FILES,
    open_bank_warehouse,
)
from propenso.operators.profiles import Profile, ColumnRoles
from propenso.operators.registry import fetch_model
from propenso.operators.trees import Ensemble, Node
from propenso.plans.deployment import deploy, deploy_file, promote_best
from propenso.plans.imported import load_champion, evaluate_file
from propenso.plans.profiling import import_training_profile, load_profile
from propenso.queries import imported
from propenso.sources.pmml import write_model
from tests.support.compare import assert_rows
from tests.support.faults import Stopped, stop_before_marking
from tests.support.tables import write_tables


def build_age_threshold_model(age_bin: int) -> bytes:
    """Build a PMML model that predicts 1 at or above `age_bin`, and null for a missing age."""
    tree = [
        Node(1, None, 2, 3, "age_bins", 1.0, 0.0, age_bin, False),
        Node(2, -1.0),
        Node(3, 1.0),
    ]
    return write_model(
        Ensemble([tree], 0.0, 1.0), [("age_bins", 1.0, 0.0)], TARGET
    ).encode()


@pytest.fixture
def sources(spark, tmp_path):
    """Write ten customers per age bin. Cardholders start at bin 6; the champion splits at 9."""
    ages_and_labels = [(1 + n % 10, int(n % 10 >= 5)) for n in range(100)] + [
        (None, 1),
        (7, None),
    ]
    return write_tables(
        tmp_path / "sources",
        feature_snapshot=[
            {"cust_id": n, "age_bins": age, TARGET: label}
            for n, (age, label) in enumerate(ages_and_labels)
        ],
        feature_split=[(n, 2) for n in range(len(ages_and_labels))],
        model_registry=[
            ("old", "cards", build_age_threshold_model(9), datetime(2025, 1, 1))
        ],
        model_files=[
            ("old", "cards", build_age_threshold_model(6)),
            ("worse", "cards", build_age_threshold_model(10)),
            ("same", "cards", build_age_threshold_model(9)),
            ("good", "cards", build_age_threshold_model(7)),
            ("best", "cards", build_age_threshold_model(6)),
            ("cut off", "cards", build_age_threshold_model(6)[:200]),
        ],
    )


@pytest.fixture
def bank(spark, sources, tmp_path):
    return open_bank_warehouse(spark, sources, str(tmp_path / "warehouse"))


def get_registered_versions(bank):
    return sorted(row.model_version for row in bank.read(MODEL_REGISTRY).collect())


def test_promotion_evaluates_every_new_valid_upload(spark, sources):
    assert_rows(
        imported.model_promote(spark, sources),
        [
            ("worse", 100, -0.1, -math.sqrt(10), False),
            ("same", 100, 0.0, None, False),
            ("good", 100, 0.2, math.sqrt(20), False),
            ("best", 100, 0.3, math.sqrt(30), True),
        ],
    )


def test_promotion_requires_significant_gain_and_is_idempotent(bank):
    def run_promotion(**kwargs):
        results_df = promote_best(
            bank, bank.read(SNAPSHOT), bank.read(MODEL_FILES), **kwargs
        )
        return [row.model_version for row in results_df.filter("promoted").collect()]

    assert run_promotion(critical_z=6) == [] and not bank.has_table(MODEL_REGISTRY)
    assert run_promotion() == ["best"] == [load_champion(bank).version]
    assert run_promotion() == [] and get_registered_versions(bank) == ["best", "old"]


@pytest.mark.parametrize(
    "other, problem", [("cut off", "not usable"), ("old", "already taken")]
)
def test_invalid_file_or_duplicate_version_aborts_entire_deployment(
    bank, other, problem
):
    with pytest.raises(ValueError, match=problem):
        deploy(
            bank, bank.read(MODEL_FILES).filter(f"model_version IN ('best', '{other}')")
        )
    assert get_registered_versions(bank) == ["old"]


def test_interrupted_deployment_preserves_champion_and_can_be_retried(bank, tmp_path):
    path = tmp_path / "model.pmml"
    path.write_bytes(build_age_threshold_model(6))
    deploy_file(bank, str(path), "cards", "first")
    with stop_before_marking(MODEL_REGISTRY), pytest.raises(Stopped):
        deploy_file(bank, str(path), "cards", "second")
    assert load_champion(bank).version == "first"
    deploy_file(bank, str(path), "cards", "second")
    assert load_champion(bank).version == "second" and get_registered_versions(
        bank
    ) == ["first", "old", "second"]


def test_first_deployment_creates_registry(spark, bank, tmp_path):
    new_bank = open_bank_warehouse(spark, None, str(tmp_path / "fresh"))
    deploy(new_bank, bank.read(MODEL_FILES).filter("model_version = 'good'"))
    assert (
        get_registered_versions(new_bank)
        == ["good"]
        == [load_champion(new_bank).version]
    )


def test_evaluation_uses_supplied_training_profile(bank, tmp_path):
    baseline_df = bank.read(SNAPSHOT).filter("age_bins <= 8")
    baseline = Profile.of(
        baseline_df, ColumnRoles(MODEL_INPUTS[:2], [TARGET], categorical=[TARGET])
    )
    model_path = tmp_path / "model.pmml"
    profile_path = tmp_path / "profile.json"
    model_path.write_bytes(build_age_threshold_model(6))
    profile_path.write_text(json.dumps(baseline.document))
    evaluate_file(
        bank,
        str(model_path),
        "cards",
        "v1",
        SNAPSHOT,
        training_profile=str(profile_path),
    )
    profile = load_profile(bank, "v1", "evaluation")
    assert profile.buckets() == baseline.buckets()
    assert (
        profile.document["features"]["age_bins"]["statistics"]["histogram"]["above"]
        == 20
    )


@pytest.mark.parametrize(
    "text", ["", "[]", '{"features": {"x": {}}}', '{"features": {}, "predictors": {}}']
)
def test_rejects_invalid_training_profile(bank, tmp_path, text):
    (tmp_path / "profile.json").write_text(text)
    with pytest.raises(ValueError):
        import_training_profile(bank, str(tmp_path / "profile.json"), "v1")
    assert load_profile(bank, "v1") is None


def test_fetch_model_rejects_oversized_file(bank):
    with pytest.raises(ValueError, match="larger than 100 bytes"):
        fetch_model(
            bank.read(MODEL_REGISTRY), "cards", "old", MODEL_INPUTS, max_bytes=100
        )


def test_promotes_candidate_with_highest_accuracy_gain(spark, regular):
    results = imported.candidate_promote(spark, regular).collect()
    [promoted] = [row for row in results if row.promoted]
    assert promoted == max(
        results, key=lambda row: (row.accuracy_gain, row.model_version)
    )
