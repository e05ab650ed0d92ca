"""Data profiles for training, evaluation and scoring, and drift between them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from propenso import banking
from propenso.banking import TARGET
from propenso.operators.latest import deduplicate_by_key
from propenso.operators.linear import LinearModel
from propenso.operators.profiles import Profile, ColumnRoles, stability_index
from propenso.runtime import cached, group_keys_by_value
from propenso.sources.files import Folder
from propenso.sources.warehouse import Warehouse

ROLES = ColumnRoles(
    features=banking.MODEL_INPUTS,
    predictors=[TARGET],
    categorical=[*banking.CATEGORICAL_INPUTS, TARGET],
    category_labels={TARGET: banking.TARGET_LABELS},
)
SCORE_ROLES = ColumnRoles(
    ["probability", "prediction"], predictors=[], categorical=["prediction"]
)

MONTH_START = "trunc(CAST(computed_at AS date), 'month') AS month_start"
COMPUTED_ON = "CAST(computed_at AS date) AS computed_on"


def record_training_profile(
    warehouse: Warehouse,
    training_rows: DataFrame,
    model: str,
    roles: ColumnRoles = ROLES,
) -> Profile:
    """Profile a model's training rows and store the result as the baseline for later runs."""
    profile = Profile.of(training_rows, roles)
    warehouse.reports(model).write_json("training_profile.json", profile.document)
    return profile


def import_training_profile(warehouse: Warehouse, path: str, model: str) -> Profile:
    """Validate and store the training profile of an externally trained model."""
    folder, separator, filename = path.rpartition("/")
    document = Folder(warehouse.spark, folder or separator or ".").read_json(filename)
    if document is None:
        raise LookupError(f"there is no training profile at {path}")
    profile = Profile.checked(document)
    warehouse.reports(model).write_json("training_profile.json", profile.document)
    return profile


def load_profile(
    warehouse: Warehouse, model: str, run_type: str = "training"
) -> Profile | None:
    """Load a model's training, evaluation or scoring profile, or return None if it is missing."""
    document = warehouse.reports(model).read_json(f"{run_type}_profile.json")
    return Profile(document) if document else None


def training_profile(warehouse: Warehouse, model: str) -> Profile:
    """Load a model's training profile, raising `LookupError` if it is missing."""
    baseline = load_profile(warehouse, model)
    if baseline is None:
        raise LookupError(f"{model} has no training profile; train it first")
    return baseline


def record_run_profile(
    warehouse: Warehouse,
    features: DataFrame,
    predictions: DataFrame,
    model: str,
    run_type: str,
) -> Profile:
    """Store the profile of an evaluation or scoring run.

    `features` holds the scored rows, and `predictions` holds the predicted class in the target
    column. Column roles and bin edges come from the model's training profile. For an externally
    trained model without one, the bin edges are derived from the run's own value ranges.
    """
    baseline = load_profile(warehouse, model)
    roles = baseline.roles() if baseline else ROLES
    profile = Profile.of_run(features, predictions, roles, baseline)
    warehouse.reports(model).write_json(f"{run_type}_profile.json", profile.document)
    return profile


def record_run_profiles(
    warehouse: Warehouse, predictions: DataFrame, models: Sequence[str], run_type: str
) -> None:
    """Store run profiles like `record_run_profile`, sharing scans across several models.

    `predictions` has one row per prediction: the features, the predicted class in the target
    column, and a `model` column with the model's index in `models`.
    """
    baselines = [load_profile(warehouse, model) for model in models]
    roles_by_index = {
        i: baseline.roles() if baseline else ROLES
        for i, baseline in enumerate(baselines)
    }
    for roles, indices in group_keys_by_value(roles_by_index):
        profiles = Profile.of_groups(
            predictions, "model", roles, {i: baselines[i] for i in indices}
        )
        for i, profile in profiles.items():
            warehouse.reports(models[i]).write_json(
                f"{run_type}_profile.json", profile.document
            )


def population_shift(features: DataFrame, baseline: Profile) -> DataFrame:
    """Compute each input's stability index over a feature table, to check if a model suits it."""
    return stability_index(features, baseline, by=[])


def monthly_drift(updates: DataFrame, baseline: Profile) -> DataFrame:
    """Compute each input's stability index per month, after deduplicating by `update_id`."""
    dated_updates = updates.selectExpr(
        "update_id", MONTH_START, *baseline.roles().features
    )
    drift = stability_index(
        deduplicate_by_key(dated_updates, "update_id"), baseline, ["month_start"]
    )
    return drift.withColumnRenamed("row_count", "updates")


def prediction_drift(
    updates: DataFrame, training_rows: DataFrame, model: LinearModel
) -> DataFrame:
    """Compute monthly drift in predicted probabilities and classes relative to the training rows.

    This shows whether input drift affects the predictions, long before labels are available.
    Rows that cannot be scored are counted in a separate bucket.
    """
    with cached(
        model.score(training_rows, [], keep_unscored=True)
    ) as training_predictions:
        baseline = Profile.of(training_predictions, SCORE_ROLES)
    scored = model.score(updates, ["update_id", "computed_at"], keep_unscored=True)
    return monthly_drift(scored, baseline)
