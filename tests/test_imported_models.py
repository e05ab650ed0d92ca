"""Tests for imported PMML models, checked against a row-by-row reference scorer."""

import hashlib
import json
from collections import Counter

import pyarrow as pa
import pytest

from propenso.banking import MODEL_INPUTS, MODEL_REGISTRY, SNAPSHOT, MODEL_FILES
from propenso.operators import registry
from propenso.operators.trees import Ensemble, Node, with_probabilities
from propenso.plans.imported import (
    STAGED_MODELS,
    evaluate_file,
    session_predictions_table,
)
from propenso.queries import imported, profiles, streams
from propenso.queries.profiles_sql import build_profile_sql
from propenso.queries.shared_sql import TEST_ROWS, scored
from propenso.sources.pmml import InvalidModelError, read_model, write_model
from tests.support.brute_force import PmmlScorer
from tests.support.compare import assert_rows, connect, get_physical_plan, fetch_records

parametrize_datasets = pytest.mark.parametrize(
    "folder", ["tiny", "awkward", "odd_models", "empty"], indirect=True
)
parametrize_model_files = pytest.mark.parametrize(
    "folder", ["tiny", "odd_models"], indirect=True
)

STUMP = Ensemble(
    [
        [
            Node(1, None, 2, 3, "age_bins", 0.5, -0.5, 1.5, False, True),
            Node(2, -1.0),
            Node(3, 0.25),
        ]
    ],
    intercept=0.125,
    coefficient=2.0,
)
STUMP_FILE = write_model(STUMP, [("age_bins", 0.5, -0.5)], "cc_acct_ind")


@pytest.fixture(params=[32, 2], ids=["one pass", "several passes"])
def models_per_pass(request, monkeypatch):
    monkeypatch.setattr(registry, "MAX_MODELS_PER_PASS", request.param)


def load_deployed_models(folder):
    rows = fetch_records(
        folder, "FROM model_registry ORDER BY deployed_at, model_version"
    )
    return [row | {"file": PmmlScorer(row["model"])} for row in rows]


def is_valid_model(content):
    is_complete = content.rstrip().endswith(b"</PMML>") and b"<TreeModel" in content
    return is_complete and all(
        column in MODEL_INPUTS for column, _, _ in PmmlScorer(content).fields.values()
    )


def labelled_test_rows(folder):
    return fetch_records(
        folder, f"FROM {scored(TEST_ROWS)} WHERE cc_acct_ind IN (0, 1)"
    )


def test_pmml_round_trip():
    assert read_model(STUMP_FILE.encode(), MODEL_INPUTS) == STUMP


# Each replacement deliberately corrupts the synthetic PMML file.
@pytest.mark.parametrize(
    "old, new",
    [
        ("</PMML>", ""),
        ("UTF-8", "no-such-encoding"),
        ("TreeModel", "ClusteringModel"),
        ('"sum"', '"majorityVote"'),
        ('"logit"', '"probit"'),
        ('FieldRef field="age_bins"', 'FieldRef field="shoe_size"'),
        ('function="*"', 'function="/"'),
        ("greaterOrEqual", "greaterThan"),
        ('greaterOrEqual" value="1.5"', 'greaterOrEqual" value="2.5"'),
        ('defaultChild="2"', 'defaultChild="9"'),
        ('Node id="3"', 'Node id="2"'),
        ('Node id="3"', 'Node id="three"'),
        ('score="0.25"', ""),
        ('score="0.25"', 'score="NaN"'),
        ('targetCategory="1"', 'targetCategory="2"'),
        ("NumericPredictor", "CategoricalPredictor"),
    ],
)
def test_rejects_malformed_or_unsupported_pmml(old, new):
    assert old in STUMP_FILE
    with pytest.raises(InvalidModelError):
        read_model(STUMP_FILE.replace(old, new).encode(), MODEL_INPUTS)


@pytest.mark.parametrize("inclusive", [False, True])
@pytest.mark.parametrize("missing_left", [False, True, None])
def test_split_handles_threshold_boundary_and_null(frame, inclusive, missing_left):
    root, *leaves = STUMP.trees[0]
    tree = [root._replace(inclusive=inclusive, missing_left=missing_left), *leaves]
    df = frame("age_bins int", [(3,), (4,), (5,), (None,)]).coalesce(1)
    df, [probability] = with_probabilities(df, [Ensemble([tree], 0.0, 1.0)])
    is_left_df = df.selectExpr("age_bins", f"{probability} < 0.5")
    assert_rows(
        is_left_df, [(3, True), (4, inclusive), (5, False), (None, missing_left)]
    )


def test_scores_deep_and_single_leaf_trees(frame):
    nodes = []
    for depth in range(400):
        nodes.append(
            Node(
                2 * depth,
                None,
                2 * depth + 1,
                2 * depth + 2,
                "x",
                1.0,
                0.0,
                depth,
                True,
            )
        )
        nodes.append(Node(2 * depth + 1, depth / 100))
    models = [
        Ensemble([[*nodes, Node(800, 4.0)]], 0.0, 1.0),
        Ensemble([[Node(0, 3.0)]], 1.0, 2.0),
    ]
    df, probabilities = with_probabilities(
        frame("x int", zip(range(401))).coalesce(1), models
    )
    log_odds_df = df.selectExpr("x", *(f"ln({p} / (1 - {p}))" for p in probabilities))
    assert_rows(log_odds_df, [(x, x / 100, 7.0) for x in range(401)])


@parametrize_model_files
def test_node_table(spark, folder):
    expected = []
    for model in load_deployed_models(folder):
        for tree_id, root in enumerate(model["file"].roots):
            for node in root.iter("Node"):
                key = (model["model_version"], tree_id, int(node.get("id")))
                if node.get("score"):
                    expected.append((*key, float(node.get("score")), *[None] * 8))
                    continue
                left, right = (child.get("id") for child in node.findall("Node"))
                predicate = node.find("Node/SimplePredicate")
                default_child = node.get("defaultChild")
                comparison = (
                    float(predicate.get("value")),
                    predicate.get("operator") == "lessOrEqual",
                )
                split = (
                    int(left),
                    int(right),
                    *model["file"].field(predicate),
                    *comparison,
                )
                expected.append(
                    (*key, None, *split, default_child and default_child == left)
                )
    assert_rows(imported.imported_model_nodes(spark, folder), expected, tolerance=0)


@parametrize_model_files
def test_registry_inventory(spark, folder):
    def get_depth(node):
        return max((1 + get_depth(child) for child in node.findall("Node")), default=0)

    models = load_deployed_models(folder)
    expected = []
    latest_by_id = {model["model_id"]: model for model in models}
    for model in models:
        scorer, version = model["file"], model["model_version"]
        predicates = [
            predicate
            for root in scorer.roots
            for predicate in root.iter("SimplePredicate")
        ]
        expected.append(
            (version, model["model_id"], model["deployed_at"], version.split("-")[0])
            + (model is models[-1], model is latest_by_id[model["model_id"]])
            + (
                len(scorer.roots),
                model["model"].count(b" score="),
                max(map(get_depth, scorer.roots)),
            )
            + (len({scorer.field(predicate)[0] for predicate in predicates}),)
        )
    assert_rows(imported.registry_inventory(spark, folder), expected)


@parametrize_model_files
def test_staging_reports_metadata_for_every_upload(spark, folder):
    expected = [
        (
            version,
            model_id,
            len(data),
            hashlib.sha256(data).hexdigest(),
            is_valid_model(data),
            False,
        )
        for version, model_id, data in map(
            dict.values, fetch_records(folder, "FROM model_files")
        )
    ]
    assert {row[4] for row in expected} == {False, True}
    assert_rows(imported.model_stage(spark, folder), expected)
    assert spark.table(STAGED_MODELS).count() == len(expected)


@parametrize_datasets
def test_every_deployed_model_scores_every_row(spark, folder, models_per_pass):
    rows = fetch_records(folder, "FROM feature_snapshot")
    expected = [
        (
            model["model_version"],
            row["cust_id"],
            row["cc_acct_ind"],
            *model["file"].answer(row),
        )
        for model in load_deployed_models(folder)
        for row in rows
    ]
    result_df = imported.imported_model_score(spark, folder)
    assert_rows(result_df.drop("score_result"), expected)
    assert "Exchange" not in get_physical_plan(result_df)
    for p, prediction, score_json in result_df.select(
        "probability", "prediction", "score_result"
    ).collect():
        keys = ("probability_0", "probability_1", "predicted_cc_acct_ind")
        assert json.loads(score_json) == (
            {} if p is None else dict(zip(keys, (1 - p, p, prediction)))
        )


@parametrize_datasets
def test_champion_predicts_and_profiles_test_rows(spark, folder):
    champion = load_deployed_models(folder)[-1]
    rows = fetch_records(folder, TEST_ROWS)
    predictions = {row["cust_id"]: champion["file"].answer(row)[1] for row in rows}
    expected = [
        (
            row["cust_id"],
            champion["model_version"],
            row["cc_acct_ind"],
            predictions[row["cust_id"]],
        )
        for row in rows
        if predictions[row["cust_id"]] is not None
    ]
    result_df = imported.score_imported(spark, folder)
    assert get_physical_plan(result_df).count("ArrowEvalPython") == 1
    assert_rows(result_df, expected)

    columns = {"cust_id": list(predictions), "prediction": list(predictions.values())}
    with connect(folder) as conn:
        conn.register(
            "classes", pa.table(columns, pa.schema(dict.fromkeys(columns, "int64")))
        )
        predictions_sql = (
            "(FROM feature_snapshot NATURAL JOIN classes WHERE prediction IS NOT NULL)"
        )
        counts = conn.sql(build_profile_sql(predictions_sql)).fetchall()
    assert_rows(profiles.profile_evaluation(spark, folder), counts)


def test_reports_latest_deployment_with_prediction_counts(spark, awkward):
    latest = load_deployed_models(awkward)[-1]
    rows = fetch_records(awkward, "FROM feature_snapshot")
    class_counts = Counter(latest["file"].answer(row)[1] for row in rows)
    metadata = latest["model_id"], latest["model_version"], latest["deployed_at"]
    expected = (*metadata, class_counts[0] + class_counts[1], class_counts[1])
    assert_rows(imported.model_latest(spark, awkward), [expected])


@parametrize_datasets
def test_evaluation_tolerates_invalid_uploads(spark, folder, models_per_pass):
    rows, expected = labelled_test_rows(folder), []
    for version, model_id, data in map(
        dict.values, fetch_records(folder, "FROM model_files")
    ):
        if not is_valid_model(data):
            expected.append((version, model_id, False, *[None] * 9))
            continue
        scorer = PmmlScorer(data)
        confusion = Counter((row["cc_acct_ind"], scorer.answer(row)[1]) for row in rows)
        tp = confusion[1, 1]
        fp = confusion[0, 1]
        fn = confusion[1, 0]
        tn = confusion[0, 0]
        n = tp + fp + fn + tn
        ratios = [
            (tp + tn, n),
            (tp, tp + fn),
            (tp, tp + fp),
            (2 * tp, 2 * tp + fp + fn),
        ]
        metrics = [f"{num / (denom or 1):.2f}" for num, denom in ratios]
        expected.append(
            (version, model_id, True, len(rows) - n, tp, fp, fn, tn, *metrics)
        )
    assert_rows(imported.evaluate_imported(spark, folder), expected)


@parametrize_datasets
def test_compares_challengers_to_champion_on_same_rows(spark, folder, models_per_pass):
    rows = labelled_test_rows(folder)
    champion = load_deployed_models(folder)[-1]["file"]
    champion_preds = [champion.answer(row)[1] for row in rows]
    linear_model = fetch_records(
        folder, "FROM linear_models ORDER BY trained_at, model_version"
    )[-1]
    challengers = {
        ("linear", linear_model["model_version"]): [row["prediction"] for row in rows]
    }
    for version, _, data in map(dict.values, fetch_records(folder, "FROM model_files")):
        if is_valid_model(data):
            scorer = PmmlScorer(data)
            challengers["uploaded", version] = [scorer.answer(row)[1] for row in rows]
    expected = []
    for key, challenger_preds in challengers.items():
        outcomes = Counter(
            (challenger_pred == row["cc_acct_ind"], champion_pred == row["cc_acct_ind"])
            for row, challenger_pred, champion_pred in zip(
                rows, challenger_preds, champion_preds
            )
            if None not in (challenger_pred, champion_pred)
        )
        n = outcomes.total()
        wins = outcomes[True, False]
        losses = outcomes[False, True]
        counts = (n, outcomes[True, True], wins, losses, outcomes[False, False])
        expected.append((*key, *counts, (wins - losses) / n if n else None))
    assert_rows(imported.champion_challenger(spark, folder), expected)


@parametrize_datasets
def test_scores_updates_with_model_deployed_as_of_event_time(
    spark, folder, models_per_pass
):
    models = load_deployed_models(folder)
    expected = []
    for row in fetch_records(folder, "SELECT DISTINCT * FROM feature_updates"):
        eligible_models = [
            model for model in models if model["deployed_at"] <= row["computed_at"]
        ]
        result = (None, None, None)
        if eligible_models:
            result = (
                eligible_models[-1]["model_version"],
                *eligible_models[-1]["file"].answer(row),
            )
        expected.append((row["update_id"], row["cust_id"], *result))
    assert_rows(streams.stream_score_imported(spark, folder), expected)


def test_evaluate_file_writes_reports_without_deploying(spark, bank, tmp_path):
    path = tmp_path / "model [new].pmml"
    path.write_text(STUMP_FILE)
    version = "../2025 trial"
    [result] = evaluate_file(
        bank, str(path), "cards", version, features=SNAPSHOT
    ).collect()

    reports = bank.reports(version)
    assert (
        reports.path.startswith(f"{bank.folder.path}/reports/")
        and ".." not in reports.path
    )
    assert reports.read_json("metrics.json")["f1-score"] == result.f1_score
    assert reports.read_json("confusion_matrix.json")["counts"][1] == [
        result.fn,
        result.tp,
    ]
    predictions_df = spark.table(session_predictions_table(version))
    assert predictions_df.columns == ["cust_id", "cc_acct_ind"]
    assert (
        reports.read_json("evaluation_profile.json")["num_rows"]
        == predictions_df.count()
        > 0
    )
    assert bank.read(STAGED_MODELS).first().model == STUMP_FILE.encode()
    assert not any(map(bank.has_table, (MODEL_REGISTRY, MODEL_FILES, STAGED_MODELS)))


def test_empty_file_is_staged_and_marked_unusable(bank, tmp_path):
    path = tmp_path / "empty.pmml"
    path.touch()
    [result] = evaluate_file(
        bank, str(path), "cards", "v0", features=SNAPSHOT
    ).collect()
    assert (result.model_version, result.usable, result.tp) == ("v0", False, None)
