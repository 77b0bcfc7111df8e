"""Guest preference modelling and add-on service recommendations."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roomtide.operators import audiences, lookalikes, services, taste, upsell
from roomtide.operators.taste import PreferenceModel
from roomtide.sources.scratch import materialize
from roomtide.sources.store import READ_ERRORS
from roomtide.sources.workspace import Workspace

__all__ = [
    "service_affinity",
    "recommender_fit",
    "similar_guests",
    "approx_similar_guests",
    "lookalike_audiences",
    "upsell_recommend",
    "upsell_messages",
    "next_best_action",
    "service_usage_completion",
]

log = logging.getLogger(__name__)

MODEL_NAME = "recommender"
AUDIENCE_EXPORT = "audiences"


def _load_guest_profiles(workspace: Workspace) -> DataFrame:
    return services.guest_profiles(workspace.input("booking_requests"))


def _fit_recommender(workspace: Workspace) -> PreferenceModel:
    with workspace.model(MODEL_NAME).new_version() as version_dir:
        return PreferenceModel.fit_into(workspace.input("service_usage"), version_dir)


def _load_or_fit_model(workspace: Workspace) -> PreferenceModel:
    """Load the saved recommender, or fit a new one if it is missing or unreadable."""
    model_store = workspace.model(MODEL_NAME)
    if model_store.exists():
        try:
            return PreferenceModel.load(workspace.spark, model_store.current())
        except READ_ERRORS:
            log.warning(
                "The recommender in %s cannot be read and is fitted again",
                model_store.path,
            )
    return _fit_recommender(workspace)


def service_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each new guest's affinity for the ten add-on services from their booking profile."""
    return services.service_affinity(_load_guest_profiles(Workspace(spark, data_dir)))


def recommender_fit(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Fit and save the recommender on past guests' service usage, and return its eight latent factors."""
    return _fit_recommender(Workspace(spark, data_dir, store_dir)).factors


def similar_guests(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find the 20 most similar past guests for each new guest."""
    workspace = Workspace(spark, data_dir, store_dir)
    return upsell.similar_guests(
        _load_guest_profiles(workspace), _load_or_fit_model(workspace)
    )


def approx_similar_guests(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    neighbours: int = 20,
) -> DataFrame:
    """Find each past guest's approximate nearest neighbours, within 0.001 in similarity of the exact ones."""
    return lookalikes.nearest_neighbours(
        _load_or_fit_model(Workspace(spark, data_dir, store_dir)).projections(),
        neighbours,
    )


def lookalike_audiences(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    min_similarity: float = audiences.MIN_SIMILARITY,
    min_recall: float = audiences.MIN_RECALL,
) -> DataFrame:
    """Export lookalike audiences, partitioned by service: past guests who are non-users but similar to its users."""
    workspace = Workspace(spark, data_dir, store_dir)
    guests_df = _load_or_fit_model(workspace).projections(
        taste.used_services_bitmask().alias("uses")
    )
    audiences_df = audiences.audiences(guests_df, min_similarity, min_recall)
    with workspace.export(AUDIENCE_EXPORT).new_version() as version_dir:
        audiences_df.write.parquet(version_dir, partitionBy="service")
    return (
        spark.read.schema(audiences_df.schema)
        .parquet(version_dir)
        .select(*audiences_df.columns)
    )


def upsell_messages(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, *, top_n: int = 3
) -> DataFrame:
    """Return each new guest's recommended services with their display names and offer text."""
    workspace = Workspace(spark, data_dir, store_dir)
    return upsell.recommend(
        _load_guest_profiles(workspace), _load_or_fit_model(workspace), top_n
    )


def upsell_recommend(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, *, top_n: int = 3
) -> DataFrame:
    """Recommend add-on services to each new guest based on similar guests' usage."""
    return upsell_messages(spark, data_dir, store_dir, top_n=top_n).drop(
        "label", "offer_text"
    )


def next_best_action(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, *, top_n: int = 3
) -> DataFrame:
    """Return each new guest's loyalty tier, top offer with its message, and estimated upsell value."""
    workspace = Workspace(spark, data_dir, store_dir)
    return upsell.next_best_action(
        _load_guest_profiles(workspace), _load_or_fit_model(workspace), top_n
    )


def service_usage_completion(
    spark: SparkSession, data_dir: str, *, top_n: int = 3
) -> DataFrame:
    """Hold out one used service per past guest and return the top recommendations alongside it."""
    masked_usage_df = materialize(
        taste.mask_one_service(
            taste.build_usage_matrix(Workspace(spark, data_dir).input("service_usage"))
        )
    )
    recommendations_df = taste.recommend_unused_services(masked_usage_df, top_n).filter(
        col("hidden_service").isNotNull()
    )
    return recommendations_df.select(
        "booking_id", "rank_no", "hidden_service", "service", "score"
    )
