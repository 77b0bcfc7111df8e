"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the input table directory. Its result is
checkpointed as Parquet in the shared scratch directory and read back, so losing an executor never forces
recomputation of more than the current stage.

All stages except the last return only the ``documents`` columns. Null ids, sources and lengths pass
through unchanged, texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, nullif

from roomtide.llm import jobs, language_id
from roomtide.llm.decontamination import find_contamination
from roomtide.llm.packing import pack_pieces
from roomtide.llm.pii import mask_pii
from roomtide.llm.simhash import drop_near_duplicates
from roomtide.llm.staging import stage
from roomtide.operators.grouping import ensure_parallelism

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# Very short texts in any language can be misclassified as gibberish.
MIN_CHARS_FOR_GIBBERISH_CHECK = 40


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str, wanted: Sequence[str] = ()
) -> DataFrame:
    """Filter out texts that are null, contain no letters, are gibberish, or score below chance for every language.

    Language prototypes are fitted on all rows with a ``lang`` label. If there are none, only texts without
    letters are dropped. Otherwise a null ``lang`` is filled with the prediction and, if ``wanted`` is given,
    texts predicted as any other language are dropped too. Duplicate rows are kept or dropped together.
    """
    docs = ensure_parallelism(docs.select(*DOCUMENT_COLUMNS))
    prototypes = language_id.fit_prototypes(docs)
    if not prototypes.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    scored_df = language_id.identify_language(
        docs, language_id.add_gibberish_prototype(prototypes), keep=DOCUMENT_COLUMNS
    )
    predicted_lang = nullif("lang_pred", lit(language_id.UNDETERMINED))
    is_accepted = (
        predicted_lang.isin(*wanted)
        if wanted
        else predicted_lang.isNotNull()
        | (length("text") < MIN_CHARS_FOR_GIBBERISH_CHECK)
    )
    filtered_df = scored_df.filter(
        is_accepted & (col("score") >= language_id.CHANCE_SCORE)
    )
    return filtered_df.withColumn("lang", coalesce("lang", predicted_lang)).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id per group. Also covers duplicate rows and texts without words."""
    return drop_near_duplicates(ensure_parallelism(docs.select(*DOCUMENT_COLUMNS)))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains an item from the ``benchmark`` table. Null and empty texts are kept."""
    benchmark_df = jobs.read_table(spark, sf_dir, "benchmark")
    flagged_df = find_contamination(
        ensure_parallelism(docs), benchmark_df, keep=DOCUMENT_COLUMNS
    )
    return flagged_df.filter(~col("contaminated")).select(*DOCUMENT_COLUMNS)


def mask_private_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``. All rows are kept; null texts become empty."""
    return mask_pii(ensure_parallelism(docs), keep=DOCUMENT_COLUMNS).select(
        *DOCUMENT_COLUMNS
    )


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a sequence of at most 1,024 tokens.

    Every row is packed, including duplicates. A null or empty text produces only the end token.
    """
    pieces_df = jobs.tokenize_documents(ensure_parallelism(docs)).withColumn(
        "ids_crc32", crc32("token_ids")
    )
    packed_df = pack_pieces(pieces_df, jobs.SEQUENCE_TOKENS)
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("pii", mask_private_spans),
    ("best_fit_packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
