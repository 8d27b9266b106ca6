"""Turn raw documents into training tokens: filter, deduplicate, mix and encode.

Run it as ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``. The data folder holds ``documents.parquet``
and ``labels.parquet``.

Every stage processes full texts, accepts duplicate rows and nulls in any column, and returns empty output for
empty input. All stages except the last pass extra columns through unchanged, regardless of their names.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    lit,
    sequence,
    struct,
    when,
)

from cohortspark.llm import jaccard_join, line_dedup, mixing, quality, sentence_pieces
from cohortspark.llm.queries import (
    MIN_QUALITY,
    MIX_CONFIG,
    train_quality_model,
    read_table,
)
from cohortspark.llm.support.steps import limit_arrow_batches, shuffles_freed
from cohortspark.session import create_session
from cohortspark.sources.folders import new_shared_folder
from cohortspark.sources.scratch import scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject. Null and empty texts are scored like any other."""
    scored = quality.score_quality(
        _wrap_documents(docs), train_quality_model(spark, docs, sf_dir), MIN_QUALITY
    )
    return _unwrap_documents(scored.filter("predicted = 1"), was_cut=lit(False))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line chunks and drop documents that lose every line. Already empty documents are kept."""
    deduplicated = line_dedup.remove_repeated_chunks(_wrap_documents(docs))
    return _unwrap_documents(
        deduplicated.filter("n_removed_lines = 0 OR n_removed_lines < n_lines"),
        col("n_removed_lines") > 0,
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates. Identical rows count as duplicates."""
    limit_arrow_batches(spark)
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to meet each source's word budget. Documents with no words are dropped."""
    return _unwrap_documents(
        mixing.mix(_wrap_documents(docs), MIX_CONFIG), col("shortened")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as sampled piece ids and check that they decode back to its text. Null text yields null ids.

    Duplicates of a row are numbered by ``epoch``, and each gets its own sampled segmentation.
    """
    limit_arrow_batches(spark)
    doc_counts = docs.groupBy("doc_id", "lang", "source", "text").agg(
        count("*").alias("epochs")
    )
    doc_epochs = doc_counts.withColumn("epoch", explode(sequence(lit(1), "epochs")))
    encoded = sentence_pieces.encode(
        doc_epochs, sentence_pieces.Vocabulary(), key_columns=("doc_id", "epoch")
    )
    return encoded.select(
        "doc_id", "lang", "source", "piece_ids", "n_pieces", "lossless", "epoch"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("ngram_jaccard_join", dedup_documents),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order. Each stage reads the previous stage's output from the shared folder.

    A stage's scratch data and input are deleted once its output is written, so at most two corpus copies are kept.
    """
    docs = read_table(spark, sf_dir, "documents")
    stages_dir = new_shared_folder(spark, "stages", temporary=True)
    for stage_index, (name, stage) in enumerate(STAGES[:-1]):
        with scratch_scope(spark):
            stage_output = stage(spark, docs, sf_dir)
            with shuffles_freed(spark):
                stage_output.write.parquet((stages_dir / name).path)
        docs = spark.read.schema(stage_output.schema).parquet((stages_dir / name).path)
        if stage_index:
            (stages_dir / STAGES[stage_index - 1][0]).remove_if_own()
    return STAGES[-1][1](spark, docs, sf_dir)


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest each row in a ``document`` struct to avoid column name collisions."""
    return docs.select(
        "doc_id",
        "text",
        "source",
        struct("*").withField("text", lit("")).alias("document"),
    )


def _unwrap_documents(wrapped_docs: DataFrame, was_cut: Column) -> DataFrame:
    """Flatten the ``document`` struct with the current text, recomputing ``n_chars`` where ``was_cut`` is true."""
    n_chars = when(was_cut, length("text")).otherwise(col("document.n_chars"))
    document = (
        col("document").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return wrapped_docs.select(document.alias("document")).select("document.*")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    options = parser.parse_args()
    run(create_session("corpus pipeline"), options.data_dir).write.parquet(
        options.output_dir
    )
