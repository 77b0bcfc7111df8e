"""Upsell recommendations for new guests, based on the service usage of their nearest-neighbour past guests.

Guests with the same profile have the same neighbours, and there are only ``N_PROFILES`` profiles. An exact
k-NN search therefore takes one pass over the past guests, and its result is always small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    greatest,
    lit,
    min_by,
    printf,
    when,
)

from roomtide.functions.numeric import TOLERANCE, case_when, lookup
from roomtide.operators.grouping import top_n_per_group
from roomtide.operators.services import (
    SERVICE_LABELS,
    SERVICES,
    UNIT_REVENUE,
    affinity,
    profile_affinities,
)
from roomtide.operators.taste import PreferenceModel, explode_top_services
from roomtide.validation import require_range

N_NEIGHBOURS = 20
_SIMILARITY_SCALE = 1_000_000

# Maximum fraction by which a score is discounted when the guest would book the service anyway.
OWN_PREFERENCE_DISCOUNT = 0.5
UPGRADE_FACTOR = 1.3

# Minimum number of completed stays for each loyalty tier.
LOYALTY_TIERS = {"Gold": 5, "Silver": 2}
ENTRY_TIER = "Bronze"

# Offer text per service, as printf templates whose arguments are the nights, the upgrade rate and the price.
OFFER_TEMPLATES = {
    "spa_treatment": "Make time to unwind during your %1$d-night stay: shall we hold a spa treatment for you?",
    "family_package": "Travelling together? Our family package has meals and outings for all ages.",
    "airport_transfer": "Skip the taxi queue: an airport transfer to our door costs %3$d.",
    "room_upgrade": "A room upgrade is open for your dates at %2$.0f a night.",
    "late_checkout": "Keep your room into the afternoon with a late checkout for %3$d.",
    "early_checkin": "Arriving in the morning? An early check-in has your room ready for %3$d.",
    "restaurant_reservation": "Our restaurant fills up quickly; may we make a reservation for you?",
    "wine_welcome": "Begin with a toast: we can have a welcome bottle of wine in your room.",
    "couples_package": "Make it an occasion with our couples package, dinner for two included.",
    "kids_club": "Our kids club keeps the children busy while you take an afternoon off.",
}


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms < TOLERANCE, np.inf, norms)


def find_profile_neighbours(model: PreferenceModel) -> DataFrame:
    """Return each profile's nearest past guests with their usage.

    Neighbours are ranked by cosine similarity rounded to six decimals, with ties broken by booking id.
    """
    loadings = model.loadings
    profile_vectors = _normalize_rows(profile_affinities() @ loadings)

    def find_partition_neighbours(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_top_k = []
        for batch in batches:
            combined = pa.concat_batches([*running_top_k, batch]).sort_by("booking_id")
            booking_vectors = _normalize_rows(
                np.column_stack([combined[name].to_numpy() for name in SERVICES])
                @ loadings
            )
            scaled_similarity = np.rint(
                profile_vectors @ booking_vectors.T * _SIMILARITY_SCALE
            ).astype(np.int64)
            k = min(N_NEIGHBOURS, combined.num_rows)
            top_indices = np.argpartition(
                np.arange(combined.num_rows) - scaled_similarity * combined.num_rows,
                k - 1,
                axis=1,
            )[:, :k]
            running_top_k = [combined.take(np.unique(top_indices))]
        if running_top_k:
            similarity = (
                np.take_along_axis(scaled_similarity, top_indices, axis=1).ravel()
                / _SIMILARITY_SCALE
            )
            neighbours = combined.take(top_indices.ravel()).append_column(
                "profile", pa.array(np.arange(top_indices.size) // k, pa.int32())
            )
            yield neighbours.append_column("similarity", pa.array(similarity))

    output_schema = f"{model.usage.schema.toDDL()}, profile int, similarity double"
    candidates = model.usage.mapInArrow(find_partition_neighbours, output_schema)
    return top_n_per_group(
        candidates, ["profile"], [desc("similarity"), "booking_id"], N_NEIGHBOURS
    )


def similar_guests(guests: DataFrame, model: PreferenceModel) -> DataFrame:
    """Return the nearest past guests for each row of ``guest_profiles``."""
    guest_neighbours = guests.join(broadcast(find_profile_neighbours(model)), "profile")
    return guest_neighbours.select("request_id", "rank_no", "booking_id", "similarity")


def _rank_profile_offers(model: PreferenceModel, top_n: int) -> DataFrame:
    require_range("top_n", top_n, 1, len(SERVICES))
    clipped_similarity = greatest("similarity", lit(0.0))
    weight = when(
        F.max(clipped_similarity).over(Window.partitionBy("profile")) > 0,
        clipped_similarity,
    ).otherwise(1.0)
    scores = (
        F.sum(col("weight") * col(name))
        / F.sum("weight")
        * (1 - OWN_PREFERENCE_DISCOUNT * affinity(name))
        for name in SERVICES
    )
    return (
        find_profile_neighbours(model)
        .withColumn("weight", weight)
        .groupBy("profile")
        .agg(*(score.alias(name) for name, score in zip(SERVICES, scores)))
        .select("profile", explode_top_services(top_n))
        .withColumn("unit_revenue", lookup(col("service"), UNIT_REVENUE))
    )


def _upgrade_rate(service: Column) -> Column:
    truncated_adr = col("adr") - col("adr") % 1
    return when(service == "room_upgrade", truncated_adr * UPGRADE_FACTOR)


def _offer_text(service: Column) -> Column:
    return printf(
        lookup(service, OFFER_TEMPLATES),
        "total_stay",
        _upgrade_rate(service),
        lookup(service, UNIT_REVENUE),
    )


def recommend(guests: DataFrame, model: PreferenceModel, top_n: int = 3) -> DataFrame:
    """Recommend the top services for each guest, based on the similarity-weighted usage of their neighbours."""
    service = col("service")
    return guests.join(broadcast(_rank_profile_offers(model, top_n)), "profile").select(
        "request_id",
        "rank_no",
        service,
        "score",
        "unit_revenue",
        lookup(service, SERVICE_LABELS).alias("label"),
        _offer_text(service).alias("offer_text"),
    )


def next_best_action(
    guests: DataFrame, model: PreferenceModel, top_n: int = 3
) -> DataFrame:
    """Return each guest's loyalty tier, best offer with its text, and the expected revenue of the top offers."""
    offers = (
        _rank_profile_offers(model, top_n)
        .groupBy("profile")
        .agg(
            min_by("service", "rank_no").alias("next_best_action"),
            F.sum(col("unit_revenue") * col("score")).alias("estimated_upsell"),
        )
    )
    action = col("next_best_action")
    completed_stays = col("previous_bookings_not_canceled")
    tier = case_when(
        (
            (completed_stays >= min_stays, name)
            for name, min_stays in LOYALTY_TIERS.items()
        ),
        ENTRY_TIER,
    )
    return guests.join(broadcast(offers), "profile").select(
        "request_id",
        "hotel_id",
        tier.alias("loyalty_tier"),
        action,
        "estimated_upsell",
        _upgrade_rate(action).alias("upgrade_rate"),
        _offer_text(action).alias("offer_text"),
    )
