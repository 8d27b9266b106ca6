"""Deduplication of long byte substrings using run-length Burrows-Wheeler indexes."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortspark.llm.kernels.arrays import merge_spans, parent_indices, ragged_indices
from cohortspark.llm.kernels.run_length_index import build_index, matching_statistics
from cohortspark.llm.kernels.texts import Texts
from cohortspark.llm.support.anchors import (
    SHARD_BYTES,
    SPANS,
    WindowConfig,
    find_repeats,
    spans_to_arrow,
    spans_from_arrow,
)
from cohortspark.llm.support.batches import struct, batched_text_udf
from cohortspark.llm.support.rows import (
    join_results,
    document_key,
    text_bytes,
    expand_struct,
)
from cohortspark.llm.support.steps import materialize

Spans = tuple[np.ndarray, np.ndarray, np.ndarray]


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 400,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove all occurrences, including the first, of each duplicated substring of ``min_bytes`` bytes.

    Passages that share an anchor are shuffled to the same shard, which makes shards highly repetitive. Each
    shard gets a run-length index whose matching statistics identify the long matches. The result is exact,
    and matches never cross document boundaries.

    Adds ``kept_bytes`` (binary, because a span boundary may split a character), ``n_bytes`` and ``spans``,
    the maximal removed ranges. Null text is treated as empty. Every row counts as an occurrence, so
    duplicate rows have their entire text removed if it is at least ``min_bytes`` long.
    Text is never truncated, other columns pass through, and empty input produces empty output.

    A passage with many words can still be under ``min_bytes``. Setting ``passage_words`` also adds ``passages``:
    the maximal ranges in which every window of that many words also occurs elsewhere, ignoring whitespace
    differences. They are found the same way, roughly doubling the total cost, and are reported but not removed.
    """
    find_spans = partial(
        find_repeats,
        docs,
        id_column=id_column,
        text_column=text_column,
        shard_bytes=shard_bytes,
    )
    join_key = document_key(id_column, text_column)
    seed_lengths = (max(1, min_bytes // 3), min_bytes - min_bytes // 12)
    duplicates = find_spans(
        WindowConfig(False, min_bytes, seed_lengths),
        partial(_find_repeated_byte_spans, min_bytes=min_bytes),
    )
    if passage_words is not None:
        windows = WindowConfig(
            True,
            passage_words,
            (max(1, passage_words // 3), passage_words - passage_words // 12),
        )
        passages = find_spans(
            windows, partial(_find_repeated_word_spans, min_words=passage_words)
        )
        duplicates = materialize(
            duplicates.join(
                passages.withColumnRenamed("spans", "passages"), list(join_key), "full"
            )
        )

    span_columns = duplicates.drop(*join_key).columns
    schema_ddl = ", ".join(
        [
            "kept_bytes binary, n_bytes long",
            *(f"{name} {SPANS}" for name in span_columns),
        ]
    )
    remove_spans_udf = batched_text_udf(
        partial(_remove_byte_spans, names=span_columns), schema_ddl
    )
    return expand_struct(
        join_results(docs, join_key, duplicates),
        remove_spans_udf(text_bytes(text_column), *span_columns),
    )


def _longest_matches(pieces: Texts, copies: np.ndarray) -> np.ndarray:
    """Return the longest match length at each byte. A duplicated piece is indexed once and fully matches its own copies."""
    match_lengths = matching_statistics(
        build_index(pieces), pieces, np.flatnonzero(copies == 1)
    )
    duplicated = np.flatnonzero(copies > 1)
    piece_indices, distance_to_end = ragged_indices(np.diff(pieces.offsets)[duplicated])
    match_lengths[
        pieces.offsets[duplicated + 1][piece_indices] - 1 - distance_to_end
    ] = (distance_to_end + 1)
    return match_lengths


def _find_repeated_byte_spans(
    pieces: Texts, copies: np.ndarray, min_bytes: int
) -> Spans:
    match_lengths = _longest_matches(pieces, copies)
    starts = np.flatnonzero(
        (match_lengths >= min_bytes) & (np.diff(match_lengths, prepend=0) >= 0)
    )
    return merge_spans(
        parent_indices(pieces.offsets, starts), starts, starts + match_lengths[starts]
    )


def _find_repeated_word_spans(
    pieces: Texts, copies: np.ndarray, min_words: int
) -> Spans:
    """Find duplicate spans by indexing word ids as fixed-width base-128 digits. Only a word's first digit sets the high bit."""
    words = pieces.words()
    word_ids = pieces.numbers(words.starts, words.ends)
    width = int(word_ids.max()).bit_length() // 7 + 1
    digits = (word_ids[:, None] >> 7 * np.arange(width) & 0x7F).astype(np.uint8)
    digits[:, 0] |= 0x80
    match_lengths = (
        _longest_matches(Texts(digits.ravel(), words.offsets * width), copies)[::width]
        // width
    )
    starts = np.flatnonzero(match_lengths >= min_words)
    return merge_spans(
        parent_indices(words.offsets, starts),
        words.starts[starts],
        words.ends[starts + match_lengths[starts] - 1],
    )


def _remove_byte_spans(
    array: pa.Array, *lists: pa.ListArray, names: list[str]
) -> pa.StructArray:
    texts = Texts.of(array)
    merged_spans = {
        name: spans_from_arrow(texts, spans) for name, spans in zip(names, lists)
    }
    span_arrays = {
        name: spans_to_arrow(texts, *spans) for name, spans in merged_spans.items()
    }
    return struct(
        kept_bytes=texts.without(*merged_spans["spans"]).arrow(),
        n_bytes=np.diff(texts.offsets),
        **span_arrays,
    )
