"""Deduplication of word sequences using seed-and-extend matching."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cohortspark.llm.kernels.arrays import merge_spans
from cohortspark.llm.kernels.seed_extension import find_repeated_spans
from cohortspark.llm.kernels.texts import Texts
from cohortspark.llm.support.anchors import (
    SHARD_BYTES,
    SPANS,
    WindowConfig,
    spans_to_arrow,
    spans_from_arrow,
    with_duplicate_spans,
)
from cohortspark.llm.support.batches import struct, batched_text_udf
from cohortspark.llm.support.rows import text_bytes, expand_struct


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove each sequence of ``min_words`` words that also starts in a lower-id document or earlier in the same text.

    Documents are joined on winnowed anchors, and matches are extended in both directions by comparing the
    actual words, so the result is exact. Words are split on any ASCII whitespace.

    No rows are dropped. Maximal duplicate spans and their trailing whitespace are removed from the text.
    Adds ``n_words``, ``n_removed`` and ``spans``, the byte ranges removed from the input text. Null text
    becomes empty. Rows with the same id and text count as one document and are not deduplicated against each other.
    Text is never truncated, other columns pass through, and empty input produces empty output.
    """
    seed_length = max(1, 2 * min_words // 5)

    def extend_seeds(
        pieces: Texts, _copies: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return find_repeated_spans(pieces, min_words, seed_length)

    with_spans = with_duplicate_spans(
        docs,
        WindowConfig(True, min_words, (seed_length,)),
        extend_seeds,
        id_column,
        text_column,
        shard_bytes,
    )
    remove_spans_udf = batched_text_udf(
        _remove_word_spans, f"text binary, n_words long, n_removed long, spans {SPANS}"
    )
    result = expand_struct(
        with_spans, remove_spans_udf(text_bytes(text_column), "spans"), text=text_column
    )
    return result.withColumn(text_column, col(text_column).cast("string"))


def _remove_word_spans(array: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    texts = Texts.of(array)
    words = texts.words()
    rows, starts, ends = spans_from_arrow(texts, spans)
    rows, start_words, end_words = merge_spans(
        rows, words.starts.searchsorted(starts), words.starts.searchsorted(ends)
    )
    starts = words.starts[start_words]
    ends = np.minimum(
        np.append(words.starts, len(texts.data))[end_words], texts.offsets[rows + 1]
    )
    return struct(
        text=texts.without(rows, starts, ends).arrow(),
        n_words=np.diff(words.offsets),
        n_removed=np.bincount(rows, end_words - start_words, len(array)).astype(
            np.int64
        ),
        spans=spans_to_arrow(texts, rows, starts, ends),
    )
