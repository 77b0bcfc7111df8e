"""Jobs that apply the corpus operators to a directory of Parquet tables.

``documents`` (doc_id, text, lang, source, n_chars) is the corpus; ``labels`` (doc_id, quality, toxic) annotates
a subset of it; ``benchmark`` (item_id, text) must be excluded from training; ``embeddings`` (vec_id, embedding,
label) and ``conversations`` (conv_id, turn, role, text) are independent tables. Jobs that fit a model reserve a
deterministic holdout set of documents, flagged as ``held_out``, for unbiased evaluation.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    make_valid_utf8,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from roomtide.llm import (
    chat_format,
    katz,
    language_id,
    pii,
    quality,
    repeats,
    simhash,
    token_alignment,
    toxicity,
)
from roomtide.llm.decontamination import find_contamination
from roomtide.llm.hard_negatives import mine_hard_negatives
from roomtide.llm.packing import assemble_sequences, pack_pieces
from roomtide.llm.pivot_index import find_near_duplicate_vectors
from roomtide.llm.tokenization import tokenize_into_pieces
from roomtide.operators.grouping import ensure_parallelism

__all__ = [
    "document_languages",
    "document_likelihoods",
    "embedding_duplicates",
    "personal_data_report",
    "document_toxicity",
    "benchmark_contamination",
    "formatted_chats",
    "document_duplicates",
    "document_quality",
    "packing_layout",
    "training_sequences",
    "hard_negatives",
    "documents_without_repeats",
    "repeat_report",
    "token_dictionary",
    "alignment_report",
]

TOKENIZER_NAME = "byte_bpe_50k.json"
PIECE_MODEL_NAME = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2
ANCHOR_INTERVAL = 100
MIN_TOXIC_SCORE = 0.5
# Below 0.5 because dropping a good document costs more than keeping a low-quality one.
MIN_QUALITY_SCORE = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "documents"))


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Flag the documents in ``fold``, assigned by the CRC-32 of ``doc_id``. Null ids are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def default_tokenizer_file(name: str = TOKENIZER_NAME) -> str:
    """Return the path of a tokenizer file (the byte-level BPE by default) under ``$TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a tokenizer file, or set TOKENIZER_DIR to a folder with {name}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a score from 0 to 1, training on two thirds of the documents."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(3, 1)
    prototypes = language_id.fit_prototypes(docs.filter(~held_out))
    return language_id.identify_language(docs, prototypes).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def document_likelihoods(
    spark: SparkSession, data_dir: str, order: int = katz.ORDER
) -> DataFrame:
    """Compute each document's log10 probability and perplexity under a Katz model trained on 90% of the corpus."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(10, 0)
    model = katz.fit_katz(docs.filter(~held_out), order)
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    return katz.score_with_katz(docs, model).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors within each label and flag the one to keep from each group."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest for the base kinds. PII values are omitted."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return pii.detect_pii(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.BASE_KINDS
        ),
        sha2(serialize_spans(filter_spans(*pii.BASE_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~_is_held_out(5, 0))


def _select_predictions(
    scored: DataFrame, min_score: float, evidence_col: str
) -> DataFrame:
    predicted = (col("score") >= min_score).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out(5, 0), "score", predicted, evidence_col)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and report its offending sentences, training on 80% of the labels."""
    docs = _read_documents(spark, data_dir)
    model = toxicity.fit_toxicity(docs, _read_training_labels(spark, data_dir))
    return _select_predictions(
        toxicity.score_toxicity(docs, model), MIN_TOXIC_SCORE, "offending"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and report its highest-weighted passage, training on 80% of the labels."""
    docs = _read_documents(spark, data_dir)
    model = quality.fit_quality(docs, _read_training_labels(spark, data_dir))
    return _select_predictions(
        quality.score_quality(docs, model), MIN_QUALITY_SCORE, "focus"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the matched item and its location."""
    return find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def format_plain_chats(conversations: DataFrame) -> DataFrame:
    """Format conversations whose turns have a ``text`` column instead of ``parts``."""
    return chat_format.format_conversations(
        conversations.withColumn("parts", chat_format.text_parts(col("text")))
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as training text with assistant loss spans, splitting very long ones into sections."""
    return format_plain_chats(read_table(spark, data_dir, "conversations"))


def compute_chat_digests(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute counts and digests to verify that formatting is lossless.

    Sections are parsed independently. SHA-256 digests cannot be merged, so the sections of a long conversation
    are concatenated again for this check only.
    """
    turns = chat_format.parse_turns(col("text"))
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    text_cols = {
        "lines": array_join(lines, ""),
        "trained": chat_format.extract_loss_text(col("text"), col("loss_spans")),
    }
    count_cols = {
        "n_turns": size("turns").cast("long"),
        "formatted_chars": length("text").cast("long"),
    }
    parsed = formatted.withColumn("turns", turns).withColumns(
        {**text_cols, **count_cols}
    )
    sorted_sections = sort_array(collect_list(struct("section", *text_cols)))
    agg_exprs = [
        *(array_join(sorted_sections[name], "") for name in text_cols),
        *map(F.sum, count_cols),
    ]
    multi_section = parsed.filter("n_sections > 1").groupBy("conv_id").agg(*agg_exprs)
    conversations = (
        parsed.filter("n_sections = 1")
        .select("conv_id", *text_cols, *count_cols)
        .union(multi_section)
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2("lines", 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def tokenize_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Tokenize documents and split the token ids into pieces that fit in a training sequence."""
    return tokenize_into_pieces(
        docs, tokenizer_file or default_tokenizer_file(), SEQUENCE_TOKENS, EOS_TOKEN_ID
    )


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    pieces = tokenize_documents(_read_documents(spark, data_dir), tokenizer_file)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids"),
        SEQUENCE_TOKENS,
    )


def training_sequences(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize all documents and pack them into sequences of token ids."""
    pieces = tokenize_documents(_read_documents(spark, data_dir), tokenizer_file)
    return assemble_sequences(pack_pieces(pieces, SEQUENCE_TOKENS))


def build_training_triplets(
    embeddings: DataFrame, anchor_every: int = ANCHOR_INTERVAL
) -> DataFrame:
    """Mine positives and hard negatives from all vectors, anchored on ids divisible by ``anchor_every``."""
    return mine_hard_negatives(embeddings, col("vec_id") % anchor_every == 0)


def hard_negatives(
    spark: SparkSession, data_dir: str, anchor_every: int = ANCHOR_INTERVAL
) -> DataFrame:
    """Return triplets of an anchor, a nearby same-label positive and an almost as close different-label negative."""
    return build_training_triplets(
        read_table(spark, data_dir, "embeddings"), anchor_every
    )


def documents_without_repeats(
    spark: SparkSession, data_dir: str, window_bytes: int = repeats.WINDOW_BYTES
) -> DataFrame:
    """Remove spans that duplicate earlier text. A multi-byte character split at a span boundary becomes U+FFFD."""
    deduped = repeats.remove_repeated_spans(
        _read_documents(spark, data_dir),
        window_bytes,
        keep=("doc_id", "lang", "source"),
    )
    text = make_valid_utf8(col("kept").cast("string"))
    return deduped.select(
        "doc_id",
        text.alias("text"),
        "lang",
        "source",
        length(text).cast("long").alias("n_chars"),
    )


def repeat_report(
    spark: SparkSession, data_dir: str, window_bytes: int = repeats.WINDOW_BYTES
) -> DataFrame:
    """Report each document's duplicate byte and span counts, with a digest of the deduplicated text."""
    n_removed = aggregate(
        "removed", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return repeats.remove_repeated_spans(
        _read_documents(spark, data_dir), window_bytes
    ).select(
        "doc_id",
        (length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _align_documents(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None,
    piece_model_file: str | None,
) -> DataFrame:
    paths = (
        tokenizer_file or default_tokenizer_file(),
        piece_model_file or default_tokenizer_file(PIECE_MODEL_NAME),
    )
    return token_alignment.align_tokens(_read_documents(spark, data_dir), *paths)


def token_dictionary(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    piece_model_file: str | None = None,
) -> DataFrame:
    """Return the aligned token id pairs of the two tokenizers, with document frequencies and best-match flags."""
    return token_alignment.count_linked_pairs(
        _align_documents(spark, data_dir, tokenizer_file, piece_model_file)
    )


def alignment_report(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    piece_model_file: str | None = None,
) -> DataFrame:
    """Report each document's token alignment counts, link frequency scores and a digest of its aligned groups."""
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    aligned = _align_documents(
        spark, data_dir, tokenizer_file, piece_model_file
    ).withColumn("groups_sha256", digest)
    return token_alignment.score_links(aligned.drop("groups")).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )
