"""Queries that run each operator on a table in a data directory: ``documents`` with ``labels``, ``embeddings`` or ``pages``."""

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    get,
    length,
    lit,
    posexplode,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
    try_add,
    when,
)

from cohortspark.llm import (
    embedding_dedup,
    jaccard_join,
    line_dedup,
    mixing,
    pii,
    quality,
    sentence_pieces,
    warc,
    whitening,
)
from cohortspark.llm.hard_negatives import mine_hard_negatives
from cohortspark.llm.substring_dedup import remove_repeated_words
from cohortspark.llm.suffix_dedup import remove_repeated_bytes
from cohortspark.llm.support.steps import limit_arrow_batches, materialize
from cohortspark.llm.top_k_search import quantize, top_k
from cohortspark.sources.folders import new_shared_folder

MIX_CONFIG = mixing.MixConfig(weights=(3, 1, 2), total=1.5, max_epochs=2)
MIN_QUALITY = 0.3
FOLDS = 5
# This key is public, so anyone can reverse its pseudonyms. Set PSEUDONYM_KEY for real data.
EXAMPLE_KEY = "example key"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    limit_arrow_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the holdout fold, which is excluded from training. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> quality.RuleEnsemble:
    return quality.fit_rules(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words taken from each document for a data mix 1.5 times the corpus size."""
    mix_plan = mixing.plan_mix(read_table(spark, data_dir, "documents"), MIX_CONFIG)
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents that share 80% of its shingles."""
    return jaccard_join.link_similar_documents(
        read_table(spark, data_dir, "documents")
    ).select("doc_id", "class_id", "n_links")


def sample_sentence_pieces(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Tokenize each document with a sampled segmentation and check that it decodes to the original text."""
    docs = read_table(spark, data_dir, "documents")
    vocabulary = sentence_pieces.Vocabulary(model_path)
    return sentence_pieces.encode(docs, vocabulary).select(
        "doc_id", "piece_ids", "n_pieces", "lossless"
    )


def dedup_line_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line chunks that already appear in an earlier document."""
    deduped = line_dedup.remove_repeated_chunks(
        read_table(spark, data_dir, "documents")
    )
    return deduped.select("doc_id", "n_lines", "n_removed_lines", "text")


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train quality rules on 80% of the labels and score every document."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality.score_quality(
        docs, train_quality_model(spark, docs, data_dir), MIN_QUALITY
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def dedup_word_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word sequences, keeping the first. Return per-document counts and a checksum of the remaining words."""
    deduped = remove_repeated_words(
        read_table(spark, data_dir, "documents"), min_words=20
    )
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def dedup_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link vectors with cosine similarity of at least 0.9 and keep the first in each connected component."""
    linked = embedding_dedup.link_similar_vectors(
        read_table(spark, data_dir, "embeddings")
    )
    return linked.select("vec_id", "n_links", "component_id", "kept")


def pseudonymize_documents(
    spark: SparkSession, data_dir: str, key: str | None = None
) -> DataFrame:
    """Pseudonymize the PII in each document using ``key``, or else the ``PSEUDONYM_KEY`` environment variable."""
    secret_key = key or os.environ.get("PSEUDONYM_KEY", EXAMPLE_KEY)
    if secret_key == EXAMPLE_KEY:
        warnings.warn(
            "anyone can undo pseudonyms under the example key; set PSEUDONYM_KEY",
            stacklevel=2,
        )
    masked = pii.pseudonymize(
        read_table(spark, data_dir, "documents"), secret_key.encode()
    )
    return masked.select(
        "doc_id",
        "text",
        size("pii").alias("n_replaced"),
        col("pii.kind").alias("kinds"),
    )


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 inner products for each vector whose id is a multiple of 50, with vectors quantized to 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantize("embedding", 256)
    )
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def dedup_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated 400-byte substrings. Return per-document counts and a checksum of the remaining bytes.

    Duplicate passages of over 50 words are often too short to be removed, so all such passages are also counted.
    """
    deduped = remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_bytes=400, passage_words=51
    )
    passage_bytes = aggregate(
        "passages", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return deduped.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        size("passages").cast("long").alias("n_repeated_passages"),
        passage_bytes.cast("long").alias("n_repeated_passage_bytes"),
    )


def mine_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vector whose id is a multiple of 100, mine 10 hard negatives for each of 5 positives.

    Vectors are quantized to 1/256 for scoring. To simulate label noise, every seventh id is first assigned the next label.
    """
    label = col("label").cast("long")
    noisy_label = when(col("vec_id") % 7 == 0, (label + 1) % 10).otherwise(label)
    vectors = read_table(spark, data_dir, "embeddings")
    vectors = vectors.withColumns(
        {"embedding": quantize("embedding", 256), "label": noisy_label}
    )
    return mine_hard_negatives(
        vectors.filter("vec_id % 100 = 0"),
        vectors,
        positives=5,
        negatives=10,
        window=(30, 90),
    )


def archive_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, with revisit records for duplicate payloads, and read back each record's metadata.

    Without ``archive_dir``, the archives are temporary and are deleted when the application ends.
    """
    path = (
        archive_dir
        or (new_shared_folder(spark, "archives", temporary=True) / "pages").path
    )
    warc.archive_pages(read_table(spark, data_dir, "pages"), path, min_revisit_bytes=0)
    records = warc.list_records(warc.read_archives(spark, path))
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "n_chunks",
        "error",
    )


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize vectors to 1/64, offset them by 1,000,000 and whiten to 32 components, returning one row per component."""
    shifted = transform(
        quantize("embedding", 64), lambda value: try_add(value, lit(1_000_000))
    )
    vectors = materialize(
        read_table(spark, data_dir, "embeddings").select(
            "vec_id", shifted.alias("embedding")
        )
    )
    model = whitening.fit_whitening(vectors, components=32)
    deviation = whitening.squared_deviation(col("embedding"), model.mean).alias(
        "deviation"
    )
    whitened = materialize(
        whitening.whiten(vectors, model).select("vec_id", deviation, "whitened")
    )
    return whitened.select("vec_id", "deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(model.mean.count).cast("long").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        get(lit(model.explained).cast("array<double>"), col("pos")).alias("explained"),
        lit(whitening.identity_error(whitened)).alias("identity_error"),
    )
