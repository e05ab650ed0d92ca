"""Scoring customers with a stored logistic model, and selecting prospects."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc

from propenso import banking
from propenso.banking import CUSTOMER_KEY, TARGET
from propenso.functions.metrics import DEFAULT_THRESHOLD
from propenso.operators.influence import top_feature_contributions
from propenso.operators.linear import LinearModel, find_model, load_model
from propenso.operators.ordering import rank_descending, top_per_group
from propenso.operators.statistics import means
from propenso.plans.profiling import record_run_profile
from propenso.plans.training import DEFAULT_VERSION, model_table_for
from propenso.sources.warehouse import Warehouse


def load_latest_linear_model(warehouse: Warehouse) -> LinearModel:
    """Load the most recently trained logistic model version, whether external or trained here."""
    return load_model(warehouse.read(banking.LINEAR_MODELS))


def stored_model(warehouse: Warehouse, version: str) -> LinearModel:
    """Load a model by short version name, preferring one trained here over an external one."""
    table = model_table_for(version)
    if warehouse.has_table(table):
        return load_model(warehouse.read(table))
    return find_model(warehouse.read(banking.LINEAR_MODELS), version)


def score(
    warehouse: Warehouse,
    features: str = banking.FEATURE_TABLE,
    predictions: str = banking.PREDICTIONS,
    model_version: str = DEFAULT_VERSION,
    schema: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Score a feature table, overwrite the predictions table and record the scoring profile.

    The output's target column holds the predicted class, which is 1 at or above `threshold`.
    Customers missing any model input are excluded from the predictions and the profile.
    """
    warehouse = warehouse.in_schema(schema)
    model = stored_model(warehouse, model_version)
    return _score(
        warehouse,
        warehouse.read(features),
        predictions,
        model,
        model_version,
        threshold,
    )


def score_rows(
    warehouse: Warehouse,
    features: DataFrame,
    predictions: str,
    model_version: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Score features like `score`, taking a DataFrame instead of a table name."""
    model = stored_model(warehouse, model_version)
    return _score(warehouse, features, predictions, model, model_version, threshold)


def _score(
    warehouse: Warehouse,
    features: DataFrame,
    predictions: str,
    model: LinearModel,
    model_version: str,
    threshold: float,
) -> DataFrame:
    scored = model.score(
        features, [CUSTOMER_KEY], prediction=TARGET, threshold=threshold
    )
    stored_predictions = warehouse.table(predictions).replace(
        scored, bucket_by=CUSTOMER_KEY
    )
    scorable_rows = features.filter(model.scorable)
    model_id = model.version or model_table_for(model_version)
    record_run_profile(
        warehouse, scorable_rows, stored_predictions, model_id, "scoring"
    )
    return stored_predictions


def best_prospects(
    features: DataFrame, model: LinearModel, per_state: int = 100
) -> DataFrame:
    """Return each state's customers without a card who are most likely to open one."""
    prospects = model.score(
        features.filter(f"{TARGET} = 0"), [CUSTOMER_KEY, "state_code"]
    )
    order = [desc("probability"), asc(CUSTOMER_KEY)]
    top_prospects = top_per_group(
        prospects.drop("prediction"), ["state_code"], order, per_state, "place"
    )
    return top_prospects.select(CUSTOMER_KEY, "state_code", "place", "probability")


def rank_customers(features: DataFrame, model: LinearModel) -> DataFrame:
    """Rank scored customers by propensity and assign each a percentile, where 1 is the top 1%."""
    scored = model.score(features, [CUSTOMER_KEY]).drop("prediction")
    ranked = rank_descending(scored, "probability", CUSTOMER_KEY, "propensity_rank")
    percentile = f"int(100 * (propensity_rank - 1) DIV {max(ranked.total, 1)}) + 1"
    return ranked.rows.selectExpr("*", f"{percentile} AS top_percent")


def explain_predictions(
    features: DataFrame, training_rows: DataFrame, model: LinearModel, reasons: int = 3
) -> DataFrame:
    """Return the inputs that raise each customer's propensity most relative to the training means."""
    training_means = means(training_rows, list(model.coefficients))
    return top_feature_contributions(
        features, model, training_means, [CUSTOMER_KEY], reasons
    )


def explain_unscored(features: DataFrame, model: LinearModel) -> DataFrame:
    """Return the customers that cannot be scored, with their missing inputs."""
    return model.explain_unscored(features, [CUSTOMER_KEY])
