"""Two-column encoding that lets Spark sort integer scores exactly, even when they overflow a long.

``score`` is clamped to the range of a long. ``wide_score`` is set only for scores at either bound, and
holds the full value in an order-preserving binary encoding.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import desc

SCORE_SCHEMA = "score long, wide_score binary"
MIN_LONG, MAX_LONG = -(2**63), 2**63 - 1
# Wide enough for the inner product of two vectors of 2**32 longs.
_WIDE_BYTES = 20
_OFFSET = 1 << (8 * _WIDE_BYTES - 1)


def score_desc_order() -> list[Column]:
    return [desc("score"), desc("wide_score")]


def clamped(score: int) -> int:
    return max(MIN_LONG, min(score, MAX_LONG))


def encode_scores(scores: Sequence[int]) -> dict[str, pa.Array]:
    wide_scores = [
        None if MIN_LONG < score < MAX_LONG else (score + _OFFSET).to_bytes(_WIDE_BYTES)
        for score in scores
    ]
    clamped_scores = list(map(clamped, scores)) if any(wide_scores) else scores
    return {
        "score": pa.array(clamped_scores, pa.int64()),
        "wide_score": pa.array(wide_scores, pa.binary()),
    }


def decode_scores(clamped_scores: pa.Array, wide_scores: pa.Array) -> list[int]:
    """Recover the exact integer scores. Inverse of :func:`encode_scores`."""
    pairs = zip(clamped_scores.to_pylist(), wide_scores.to_pylist())
    return [
        score if wide_score is None else int.from_bytes(wide_score) - _OFFSET
        for score, wide_score in pairs
    ]
