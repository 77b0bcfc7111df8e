"""Parse raw replies from external text models. Malformed replies are skipped and never fail a job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    bit_xor,
    col,
    count,
    exists,
    lit,
    lower,
    min_by,
    transform,
    try_element_at,
    try_parse_json,
    when,
    xxhash64,
    zip_with,
)

from roomtide.functions.json_values import (
    allow_duplicate_json_keys,
    flag_at,
    is_object,
    is_single_json_object,
    is_one_json_value,
    get_json_array,
    number_at,
    text_at,
)
from roomtide.functions.numeric import at_least, at_most, case_when, lookup, fill_null
from roomtide.functions.reshape import make_struct, explode_cases
from roomtide.functions.text import strip_code_fences

HTTP_OK = 200
NEGATIVE, NEUTRAL, POSITIVE = LABELS = ("Negative", "Neutral", "Positive")
DEFAULT_CONFIDENCE = 0.5

# Maps the hosted classifiers' lowercased output labels to sentiment labels.
HOSTED_LABELS = {
    "label_0": NEGATIVE,
    "negative": NEGATIVE,
    "label_2": POSITIVE,
    "positive": POSITIVE,
}
IRONY_LABELS = ("irony", "ironic")
ASPECT_LABELS = {
    "room": "room quality",
    "service": "staff service",
    "food": "food and dining",
    "value": "value for money",
    "location": "location and surroundings",
}
HOSTED_TASKS = ("sentiment", "irony", "aspects")
ASPECT_COLUMNS = tuple(f"aspect_{aspect}" for aspect in ASPECT_LABELS)

SARCASTIC_ABOVE = 0.65
MENTIONED_ABOVE = 0.25
CLEAR_ASPECT_SCORE = 0.1


def _filter_successful_replies(replies: DataFrame, *tasks: str) -> DataFrame:
    successful = replies.filter(
        (col("http_status") == HTTP_OK) & col("review_id").isNotNull()
    )
    return successful.filter(col("task").isin(*tasks))


def reply_fingerprints(replies: DataFrame) -> DataFrame:
    """Return a hash per review that changes whenever the review gets a new successful reply."""
    successful = _filter_successful_replies(replies, *HOSTED_TASKS, "llm")
    return successful.groupBy("review_id").agg(
        bit_xor(xxhash64("reply_id", "task")).alias("reply_digest")
    )


def _parse_label_scores(body: Column) -> Column:
    """Parse a classifier's flat or nested list into (lowercased label, score) structs."""
    return transform(
        F.filter(get_json_array(body, "$[0]", "$"), is_object),
        lambda entry: make_struct(
            label=lower(text_at(entry, "$.label")),
            score=fill_null(number_at(entry, "$.score"), 0.0),
        ),
    )


def _last_score_for_label(entries_col: str, label: Column | str) -> Column:
    return try_element_at(
        F.filter(entries_col, lambda entry: entry["label"] == label), lit(-1)
    )["score"]


def parse_hosted_replies(replies: DataFrame) -> DataFrame:
    """Return one row per review with a hosted sentiment reply, including sarcasm and aspects where available.

    The first reply with a valid body is used for each task; all three are selected in a single aggregation.
    """
    allow_duplicate_json_keys(replies.sparkSession)
    valid = _filter_successful_replies(replies, *HOSTED_TASKS).filter(
        is_one_json_value(col("body"))
    )
    bodies = valid.groupBy("review_id").agg(
        *(
            min_by("body", when(col("task") == task, col("reply_id"))).alias(task)
            for task in HOSTED_TASKS
        )
    )
    with_sentiment = bodies.filter(col("sentiment").isNotNull())
    parsed = with_sentiment.withColumns(
        {task: try_parse_json(task) for task in HOSTED_TASKS}
    )

    def to_sentiment_class(entry: Column) -> Column:
        return make_struct(
            label=lookup(entry["label"], HOSTED_LABELS, NEUTRAL), score=entry["score"]
        )

    def to_mention(label: Column, score: Column) -> Column:
        # zip_with pads the shorter array with nulls; padded positions are not valid pairs.
        return make_struct(
            label=when(score.isNotNull(), text_at(label)), score=number_at(score)
        )

    def is_ironic(entry: Column) -> Column:
        return entry["label"].isin(*IRONY_LABELS) & (entry["score"] > SARCASTIC_ABOVE)

    def to_ranking_key(label: Column, index: Column) -> Column:
        return make_struct(
            score=_last_score_for_label("classes", label), earliness=-index, label=label
        )

    aspects = col("aspects")
    extracted = parsed.select(
        "review_id",
        transform(_parse_label_scores(col("sentiment")), to_sentiment_class).alias(
            "classes"
        ),
        fill_null(exists(_parse_label_scores(col("irony")), is_ironic), False).alias(
            "sarcasm_flag"
        ),
        zip_with(
            get_json_array(aspects, "$.labels"),
            get_json_array(aspects, "$.scores"),
            to_mention,
        ).alias("mentions"),
    )
    positive, negative = (
        fill_null(_last_score_for_label("classes", label), 0.0)
        for label in (POSITIVE, NEGATIVE)
    )
    scored = extracted.select(
        "review_id",
        array_max(transform(array_distinct("classes.label"), to_ranking_key)).alias(
            "best"
        ),
        (positive - negative).alias("polarity"),
        "sarcasm_flag",
        *(
            _last_score_for_label("mentions", label).alias(f"mention_{aspect}")
            for aspect, label in ASPECT_LABELS.items()
        ),
    )
    mentions = {aspect: col(f"mention_{aspect}") for aspect in ASPECT_LABELS}
    return scored.withColumns(
        {
            "label": fill_null("best.label", NEUTRAL),
            "confidence": fill_null("best.score", DEFAULT_CONFIDENCE),
            **{
                f"aspect_{aspect}": when(
                    mention > MENTIONED_ABOVE, (2 * mention - 1) * F.abs("polarity")
                )
                for aspect, mention in mentions.items()
            },
        }
    ).drop("best")


def aspect_scores(hosted_results: DataFrame) -> DataFrame:
    """Unpivot ``parse_hosted_replies`` output to one row per review and mentioned aspect, with a red/amber/green band."""
    aspects = {
        aspect: {
            "mention_score": col(f"mention_{aspect}"),
            "aspect_score": col(f"aspect_{aspect}"),
        }
        for aspect in ASPECT_LABELS
    }
    score = col("aspect_score")
    is_positive = at_least(score, CLEAR_ASPECT_SCORE)
    is_negative = at_most(score, -CLEAR_ASPECT_SCORE)
    band = case_when([(is_positive, "green"), (is_negative, "red")], "amber")
    return (
        hosted_results.select("review_id", explode_cases("aspect", aspects))
        .filter(score.isNotNull())
        .withColumn("band", band)
    )


def _is_valid_chat_json() -> Column:
    return is_single_json_object(strip_code_fences(col("body")))


def _with_chat_fields(replies: DataFrame) -> DataFrame:
    """Add typed columns parsed from a chat model's valid JSON ``body``; null where missing or of the wrong type."""
    answer = col("answer")
    return replies.withColumn(
        "answer", try_parse_json(strip_code_fences(col("body")))
    ).withColumns(
        {
            "text": text_at(answer, "$.text"),
            "label": text_at(answer, "$.label"),
            "polarity": number_at(answer, "$.polarity"),
            "confidence": number_at(answer, "$.confidence"),
            "sarcasm_flag": flag_at(answer, "$.sarcasm_flag"),
            "themes": array_join(
                transform(
                    get_json_array(answer, "$.themes"), lambda theme: text_at(theme)
                ),
                ", ",
            ),
            **{
                f"aspect_{aspect}": number_at(answer, f"$.aspects.{aspect}")
                for aspect in ASPECT_LABELS
            },
        }
    )


def parse_chat_replies(replies: DataFrame) -> DataFrame:
    """Parse the first valid chat model reply for each review that has one."""
    allow_duplicate_json_keys(replies.sparkSession)
    first_replies = (
        _filter_successful_replies(replies, "llm")
        .filter(_is_valid_chat_json())
        .groupBy("review_id")
        .agg(
            F.min("reply_id").alias("reply_id"),
            min_by("body", "reply_id").alias("body"),
        )
    )
    defaults = {
        "label": NEUTRAL,
        "polarity": 0.0,
        "confidence": DEFAULT_CONFIDENCE,
        "sarcasm_flag": False,
    }
    return _with_chat_fields(first_replies).select(
        "review_id",
        "reply_id",
        *(fill_null(name, default).alias(name) for name, default in defaults.items()),
        "themes",
        *ASPECT_COLUMNS,
    )


def teacher_examples(replies: DataFrame) -> DataFrame:
    """Return one labelled training example per valid teacher model reply."""
    allow_duplicate_json_keys(replies.sparkSession)
    valid = replies.filter(
        (col("task") == "teacher")
        & (col("http_status") == HTTP_OK)
        & _is_valid_chat_json()
    )
    return _with_chat_fields(valid).select(
        "reply_id",
        "text",
        "label",
        "polarity",
        "confidence",
        "sarcasm_flag",
        col("prompt").alias("prompt_template"),
        lit("teacher").alias("source"),
        "themes",
        *ASPECT_COLUMNS,
    )


def skipped_teacher_replies(replies: DataFrame) -> DataFrame:
    """Return the teacher replies that produce no training example, each with the reason it was skipped."""
    allow_duplicate_json_keys(replies.sparkSession)
    call_failed = ~col("http_status").eqNullSafe(HTTP_OK)
    reason = case_when(
        [(call_failed, "call_failed"), (~_is_valid_chat_json(), "unreadable")]
    )
    with_reason = replies.filter(col("task") == "teacher").select(
        "reply_id", "http_status", "body", reason.alias("reason")
    )
    return with_reason.filter(col("reason").isNotNull())


def label_distribution(examples: DataFrame) -> DataFrame:
    return examples.groupBy("label").agg(count("*").alias("label_rows"))


def with_label_counts(examples: DataFrame, distribution: DataFrame) -> DataFrame:
    """Add the row count of each example's label. Null labels count as their own group."""
    label_counts = distribution.withColumnRenamed("label", "counted_label")
    return examples.join(
        label_counts, col("label").eqNullSafe(col("counted_label"))
    ).drop("counted_label")
