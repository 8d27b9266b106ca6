"""Corpus sharding that co-locates identical word or byte windows in a single task of bounded size.

Identical windows have the same winnowed anchor, so a window whose anchor occurs once is unique and needs
no shard. The other windows are extracted as pieces of text and assigned to a shard by anchor alone:

- A rare anchor is sharded by one of the locations where it occurs. The anchors of a duplicated passage
  resolve to the same location, so the passage is shuffled as a unit.
- A frequent anchor gets its own shard. Identical pieces are pre-aggregated before the shuffle.
- An anchor with more than ``shard_bytes`` of text has its distinct pieces resharded with a longer seed.
  The final seed is the full window, at which point all pieces in a shard are identical.

Each window belongs to exactly one piece. A text or piece is identified by its location: the ``id`` and
``version`` of its document, and ``origin``, its byte offset in that document.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    floor,
    lit,
    sort_array,
    when,
    xxhash64,
)

from cohortspark.llm.kernels.arrays import merge_spans, counts_to_offsets, run_bounds
from cohortspark.llm.kernels.texts import Texts
from cohortspark.llm.kernels.winnowing import winnow
from cohortspark.llm.support.batches import (
    map_batches,
    map_whole_groups,
    numbers,
    struct,
)
from cohortspark.llm.support.rows import join_results, document_key, text_bytes
from cohortspark.llm.support.steps import materialize, materialize_with_count
from cohortspark.operators.frames import union_all

SPANS = "array<struct<start int, end int>>"
# Maximum text per anchor in a task. Set high because splitting an anchor may copy each of its windows.
SHARD_BYTES = 4 << 20
# Approximate maximum piece size. Anchors in the same block of a document share a shard.
BLOCK_BYTES = 4096
BLOCK_WORDS = 640
RARE_ANCHOR_MAX_HITS = 48

_LOCATION_COLUMNS = ["id", "version", "origin"]
_LOCATION_SCHEMA = "id long, version long, origin int"

# Takes pieces sorted by location and their copy counts. Returns the piece index, start and end of each span.
Matcher = Callable[[Texts, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class WindowConfig:
    """Windows of ``length`` words or bytes, anchored by each seed length in ``seeds`` and finally by the full window."""

    by_word: bool
    length: int
    seeds: tuple[int, ...]

    def __post_init__(self):
        if not all(
            0 < seed_length <= self.length for seed_length in (*self.seeds, self.length)
        ):
            raise ValueError(
                "a seed has at least one unit and is no longer than a window"
            )


def with_duplicate_spans(
    docs: DataFrame,
    windows: WindowConfig,
    matcher: Matcher,
    id_column: str,
    text_column: str,
    shard_bytes: int,
) -> DataFrame:
    """Add ``spans``: possibly overlapping byte ranges from ``matcher``, plus every copy of a piece after the first."""
    duplicates = find_repeats(
        docs, windows, matcher, id_column, text_column, shard_bytes
    )
    return join_results(docs, document_key(id_column, text_column), duplicates)


def find_repeats(
    docs: DataFrame,
    windows: WindowConfig,
    matcher: Matcher,
    id_column: str,
    text_column: str,
    shard_bytes: int,
) -> DataFrame:
    """Return the ``spans`` of :func:`with_duplicate_spans`, keyed by ``id`` and ``version``, for documents that have any."""
    doc_key = document_key(id_column, text_column)
    texts = docs.select(
        *doc_key.values(), lit(0), lit(1).cast("long"), text_bytes(text_column)
    )
    texts = texts.toDF(*_LOCATION_COLUMNS, "copies", "text")

    piece_dfs, span_dfs = [], []
    for seed_length in sorted({*windows.seeds, windows.length}):
        segments = _find_shared_segments(texts, windows, seed_length, shard_bytes)
        pieces = materialize(_extract_pieces(texts, segments))
        grouped = pieces.groupBy("shard", "crowded", "text")
        deduped = grouped.agg(
            F.min(F.struct(*_LOCATION_COLUMNS)).alias("place"),
            F.sum("copies").alias("copies"),
        )
        deduped, n_to_reshard = materialize_with_count(
            deduped.select("*", "place.*").drop("place"), col("crowded")
        )
        duplicate_pieces = pieces.join(deduped, _LOCATION_COLUMNS, "left_anti")
        span_dfs.append(
            duplicate_pieces.selectExpr(
                "id", "version", "origin AS start", "origin + length AS end"
            )
        )
        piece_dfs.append(deduped.filter("NOT crowded"))
        texts = deduped.filter("crowded").select(*texts.columns)
        if not n_to_reshard:
            break

    span_dfs.append(_match_pieces(union_all(piece_dfs), matcher))
    spans_by_doc = (
        union_all(span_dfs)
        .groupBy(*doc_key)
        .agg(collect_set(F.struct("start", "end")).alias("spans"))
    )
    return materialize(spans_by_doc)


def spans_from_arrow(
    texts: Texts, spans: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each text's ``spans`` and return their row indices and their start and end offsets in the batch buffer."""
    rows = pc.list_parent_indices(spans).to_numpy()
    starts, ends = numbers(spans.flatten(), "start", "end")
    return merge_spans(rows, texts.offsets[rows] + starts, texts.offsets[rows] + ends)


def spans_to_arrow(
    texts: Texts, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Convert batch buffer offsets to a list of spans per text. Inverse of :func:`spans_from_arrow`."""
    spans = struct(start=starts - texts.offsets[rows], end=ends - texts.offsets[rows])
    return pa.LargeListArray.from_arrays(
        counts_to_offsets(np.bincount(rows, minlength=len(texts.offsets) - 1)), spans
    )


def _find_shared_segments(
    texts: DataFrame, windows: WindowConfig, seed_length: int, shard_bytes: int
) -> DataFrame:
    """Collect the segments with a repeated anchor, and their shards, into ``stretches`` for each text that has any."""

    def compute_anchors(batch: pa.RecordBatch) -> dict:
        block_size = BLOCK_WORDS if windows.by_word else BLOCK_BYTES
        anchors = winnow(
            Texts.of(batch["text"]),
            windows.by_word,
            windows.length,
            seed_length,
            block_size,
        )
        capped_copies = np.minimum(batch["copies"].to_numpy(), 2)[anchors.row]
        return (
            anchors._asdict()
            | {name: batch[name].take(anchors.row) for name in _LOCATION_COLUMNS}
            | {"hits": anchors.hits * capped_copies}
        )

    schema_ddl = (
        f"{_LOCATION_SCHEMA}, number int, anchor long, start int, end int, hits int"
    )
    segments = materialize(map_batches(texts, compute_anchors, schema_ddl))
    block_hash = xxhash64(
        "id", "version", floor((col("origin") + col("start")) / BLOCK_BYTES)
    )
    anchor_stats = segments.groupBy("anchor").agg(
        F.sum("hits").alias("hits"),
        F.sum(col("end") - col("start")).alias("bytes"),
        F.min(block_hash).alias("spot"),
    )
    is_frequent = col("hits") > RARE_ANCHOR_MAX_HITS
    anchor_shards = anchor_stats.filter("hits > 1").select(
        "anchor",
        when(is_frequent, col("anchor")).otherwise(col("spot")).alias("shard"),
        (
            is_frequent
            & (col("bytes") > shard_bytes)
            & lit(seed_length < windows.length)
        ).alias("crowded"),
    )
    # Both sides are materialized so that AQE can split the skewed partition of a hot anchor.
    shared_segments = segments.join(materialize(anchor_shards), "anchor")
    segment = F.struct("number", "shard", "crowded", "start", "end")
    return materialize(
        shared_segments.groupBy(*_LOCATION_COLUMNS).agg(
            sort_array(collect_set(segment)).alias("stretches")
        )
    )


def _extract_pieces(texts: DataFrame, segments: DataFrame) -> DataFrame:
    """Merge adjacent segments assigned to the same shard and extract their text."""

    def extract_batch(batch: pa.RecordBatch) -> dict:
        rows = pc.list_parent_indices(batch["stretches"]).to_numpy()
        flat_segments = batch["stretches"].flatten()
        segment_index, shard, is_oversized, start, end = numbers(
            flat_segments, "number", "shard", "crowded", "start", "end"
        )
        bounds = run_bounds(
            rows, segment_index - np.arange(len(rows)), shard, is_oversized
        )
        run_starts = bounds[:-1]
        rows, start, end = rows[run_starts], start[run_starts], end[bounds[1:] - 1]
        data, offsets = Texts.of(batch["text"])
        piece_texts = [
            data[lo:hi].tobytes()
            for lo, hi in zip(offsets[rows] + start, offsets[rows] + end)
        ]
        return {
            name: batch[name].take(rows) for name in ("id", "version", "copies")
        } | {
            "origin": batch["origin"].to_numpy()[rows] + start,
            "length": end - start,
            "shard": shard[run_starts],
            "crowded": is_oversized[run_starts],
            "text": pa.array(piece_texts, pa.large_binary()),
        }

    schema_ddl = f"{_LOCATION_SCHEMA}, length int, copies long, shard long, crowded boolean, text binary"
    return map_batches(
        texts.join(segments, _LOCATION_COLUMNS), extract_batch, schema_ddl
    )


def _match_pieces(pieces: DataFrame, matcher: Matcher) -> DataFrame:
    def match_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        batch = batch.sort_by([(name, "ascending") for name in _LOCATION_COLUMNS])
        texts = Texts.of(batch["text"])
        ids, versions, origins, copies = numbers(batch, *_LOCATION_COLUMNS, "copies")
        rows, starts, ends = matcher(texts, copies)
        shift = origins[rows] - texts.offsets[rows]
        yield {
            "id": ids[rows],
            "version": versions[rows],
            "start": starts + shift,
            "end": ends + shift,
        }

    return map_whole_groups(
        pieces.drop("crowded"),
        "shard",
        match_batch,
        "id long, version long, start int, end int",
    )
