"""Explicit schemas for all input tables. Schemas are never inferred from data."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
INSTANT = TimestampType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


HOTELS = _struct(
    hotel_id=LONG,
    hotel_name=TEXT,
    hotel=TEXT,
    market_id=LONG,
    capacity=INT,
    current_adr=DOUBLE,
)

BOOKINGS = _struct(
    booking_id=LONG,
    hotel_id=LONG,
    arrival_date=DATE,
    arrival_date_year=INT,
    arrival_date_month=TEXT,
    arrival_date_week=INT,
    hotel=TEXT,
    is_canceled=INT,
    lead_time=INT,
    stays_in_weekend_nights=INT,
    stays_in_week_nights=INT,
    adults=INT,
    children=DOUBLE,
    babies=INT,
    meal=TEXT,
    country=TEXT,
    market_segment=TEXT,
    distribution_channel=TEXT,
    is_repeated_guest=INT,
    previous_cancellations=INT,
    previous_bookings_not_canceled=INT,
    reserved_room_type=TEXT,
    booking_changes=INT,
    deposit_type=TEXT,
    days_in_waiting_list=DOUBLE,
    customer_type=TEXT,
    adr=DOUBLE,
    required_car_parking_spaces=INT,
    total_of_special_requests=INT,
    total_stay=INT,
    total_guests=DOUBLE,
    revenue=DOUBLE,
    source=TEXT,
    loaded_at=INSTANT,
)

# Raw columns of the external booking export, in source order.
FEED_RAW_COLUMNS = (
    "hotel",
    "is_canceled",
    "lead_time",
    "arrival_date_year",
    "arrival_date_month",
    "arrival_date_day_of_month",
    "stays_in_weekend_nights",
    "stays_in_week_nights",
    "adults",
    "children",
    "babies",
    "meal",
    "country",
    "market_segment",
    "distribution_channel",
    "is_repeated_guest",
    "previous_cancellations",
    "previous_bookings_not_canceled",
    "reserved_room_type",
    "booking_changes",
    "deposit_type",
    "agent",
    "company",
    "days_in_waiting_list",
    "customer_type",
    "adr",
    "required_car_parking_spaces",
    "total_of_special_requests",
)
BOOKING_FEED = _struct(
    line_id=LONG, hotel_id=LONG, origin=TEXT, **dict.fromkeys(FEED_RAW_COLUMNS, TEXT)
)

EXTERNAL_REGS = _struct(
    market_id=LONG,
    ds=DATE,
    temperature_c=DOUBLE,
    precipitation_mm=DOUBLE,
    local_events=INT,
    holiday_flag=INT,
    competitor_adr=DOUBLE,
    cpi_yoy=DOUBLE,
    consumer_confidence=DOUBLE,
    search_trend=DOUBLE,
    loaded_at=INSTANT,
)

FORECAST_LOG = _struct(
    run_id=LONG,
    hotel_id=LONG,
    issued_at=INSTANT,
    metric=TEXT,
    ds=DATE,
    yhat=DOUBLE,
    yhat_lower=DOUBLE,
    yhat_upper=DOUBLE,
)

SCORE_LOG = _struct(
    score_id=LONG,
    booking_id=LONG,
    scored_at=INSTANT,
    model_version=TEXT,
    cancel_prob=DOUBLE,
)

# Booking attributes that a scoring request may include.
_REQUEST_FIELDS = (
    "hotel",
    "lead_time",
    "arrival_date_month",
    "total_stay",
    "total_guests",
    "adults",
    "children",
    "babies",
    "meal",
    "country",
    "market_segment",
    "distribution_channel",
    "is_repeated_guest",
    "previous_cancellations",
    "previous_bookings_not_canceled",
    "reserved_room_type",
    "booking_changes",
    "deposit_type",
    "days_in_waiting_list",
    "customer_type",
    "required_car_parking_spaces",
    "total_of_special_requests",
    "adr",
)
BOOKING_REQUESTS = _struct(
    request_id=LONG,
    hotel_id=LONG,
    received_at=INSTANT,
    **{name: BOOKINGS[name].dataType for name in _REQUEST_FIELDS},
)

OVERBOOKING_REQUESTS = _struct(
    request_id=LONG,
    hotel_id=LONG,
    stay_date=DATE,
    capacity=INT,
    c_empty=DOUBLE,
    c_walk=DOUBLE,
    max_walk_prob=DOUBLE,
    tiers=ArrayType(
        _struct(
            tier=TEXT,
            n_bookings=INT,
            cancel_prob=DOUBLE,
            adr=DOUBLE,
            stay_nights=DOUBLE,
        )
    ),
)

SERVICE_USAGE = _struct(
    booking_id=LONG, service=TEXT, strength=DOUBLE, posted_at=INSTANT
)

REVIEWS = _struct(
    review_id=LONG,
    hotel_id=LONG,
    review_date=DATE,
    nationality=TEXT,
    score=DOUBLE,
    text=TEXT,
    received_at=INSTANT,
)

MODEL_REPLIES = _struct(
    reply_id=LONG,
    review_id=LONG,
    task=TEXT,
    http_status=INT,
    received_at=INSTANT,
    prompt=TEXT,
    body=TEXT,
)

LEXICON = _struct(term=TEXT, polarity=DOUBLE, subjectivity=DOUBLE)

EVENTS = _struct(event_id=LONG, ts=INSTANT, user_id=LONG, event_type=TEXT, value=DOUBLE)

INPUT_SCHEMAS = {
    "hotels": HOTELS,
    "bookings": BOOKINGS,
    "booking_feed": BOOKING_FEED,
    "external_regs": EXTERNAL_REGS,
    "forecast_log": FORECAST_LOG,
    "score_log": SCORE_LOG,
    "booking_requests": BOOKING_REQUESTS,
    "overbooking_requests": OVERBOOKING_REQUESTS,
    "service_usage": SERVICE_USAGE,
    "reviews": REVIEWS,
    "model_replies": MODEL_REPLIES,
    "lexicon": LEXICON,
    "events": EVENTS,
}
