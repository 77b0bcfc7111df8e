"""Model-agnostic feature attribution for cancellation models, used to audit a challenger before deployment."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from roomtide.defaults import SEED
from roomtide.operators import features, logistic
from roomtide.operators.boosting import BoostedModel
from roomtide.operators.features import FEATURE_COLUMNS
from roomtide.operators.sampled_attribution import (
    N_PERMUTATIONS,
    ArrayScorer,
    compare_feature_attributions,
    compute_feature_attributions,
)
from roomtide.operators.trees import Forest, Tree
from roomtide.plans import cancellations
from roomtide.plans.challengers import BOOSTED_MODEL
from roomtide.sources.workspace import Workspace
from roomtide.validation import require_choice

__all__ = ["explain_request_fields", "model_reliance"]

MODELS = ("served", "linear", "boosted")
BACKGROUND_TABLE = "audit_background"
# Each background row adds up to 21 model evaluations per permutation and explained booking.
N_BACKGROUND = 10


def _build_tree_scorer(
    categories: dict[str, list[str]], trees: Sequence[Tree]
) -> ArrayScorer:
    return ArrayScorer(
        features.ENCODED_COLUMNS,
        partial(features.coded, categories=categories),
        Forest(trees).margins,
    )


def _build_scorer(workspace: Workspace, model: str) -> ArrayScorer:
    require_choice("model", model, MODELS)
    if model == "served":
        served_model = cancellations.stored_classifier(workspace)
        return _build_tree_scorer(
            features.categories_by_column(served_model.indicators),
            served_model.coded_trees,
        )
    if model == "boosted":
        boosted_model = BoostedModel.load(
            workspace.spark, workspace.model(BOOSTED_MODEL).current()
        )
        return _build_tree_scorer(boosted_model.categories, boosted_model.trees)
    linear_model = logistic.fit(cancellations.stored_cleaned(workspace))
    return ArrayScorer(
        features.ENCODED_COLUMNS, linear_model.encode, linear_model.log_odds
    )


def explain_request_fields(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    model: str = "served",
    n_background: int = N_BACKGROUND,
    n_orders: int = N_PERMUTATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Compute each feature's contribution to the cancellation risk of every new booking.

    ``model`` selects the ``served`` classifier, the ``linear`` baseline, or the ``boosted`` model, which must
    first be saved by ``cancellation_learning_curve``. All models share one stored, seeded background sample;
    a larger sample is more representative, but runtime grows linearly with its size.
    """
    workspace = Workspace(spark, data_dir, store_dir)
    scorer = _build_scorer(workspace, model)
    requests = cancellations.complete_requests(workspace)
    background = cancellations.stored_background(
        workspace, BACKGROUND_TABLE, n_background, seed
    )
    return compute_feature_attributions(
        scorer, requests, background, "request_id", FEATURE_COLUMNS, n_orders, seed
    )


def model_reliance(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    rival: str = "linear",
    n_background: int = N_BACKGROUND,
    n_orders: int = N_PERMUTATIONS,
) -> DataFrame:
    """Compare the feature attributions of the served classifier and a challenger across all new bookings.

    Both models score the same perturbed samples, so most of the sampling noise cancels out.
    """
    require_choice("rival", rival, MODELS)
    store_dir = Workspace(spark, data_dir, store_dir).store_dir
    attributions = (
        explain_request_fields(
            spark,
            data_dir,
            store_dir,
            model=model,
            n_background=n_background,
            n_orders=n_orders,
        )
        for model in ("served", rival)
    )
    return compare_feature_attributions(*attributions, "request_id")
