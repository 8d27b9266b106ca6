"""Helpers for running vectorized functions on Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from cohortspark.llm.kernels.arrays import run_bounds

# Vectorized code is fastest when a batch of text is about the size of the CPU cache.
PART_BYTES = 1 << 20


def batched_text_udf(
    func: Callable[..., pa.Array], schema_ddl: str, part_bytes: int = PART_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on slices of rows whose first argument totals about ``part_bytes``."""
    result_type = DataType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(result_type)

    def apply(*columns: pa.Array) -> pa.Array:
        lengths = pc.binary_length(columns[0]).fill_null(0).to_numpy()
        bounds = run_bounds((np.cumsum(lengths) - lengths) // part_bytes)
        parts = (
            func(*(column[start:end] for column in columns))
            for start, end in pairwise(bounds)
        )
        return pa.concat_arrays(
            [pa.array([], arrow_type), *(part.cast(arrow_type) for part in parts)]
        )

    # The UDF is deterministic, but marking it nondeterministic stops the optimizer from inlining it at every use.
    return arrow_udf(apply, result_type).asNondeterministic()


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema_ddl: str
) -> DataFrame:
    """Apply ``func`` to each non-empty Arrow batch. ``func`` returns a dict of output columns."""
    return _map_in_arrow(
        df, lambda batches: (func(batch) for batch in batches if len(batch)), schema_ddl
    )


def map_whole_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Iterable[dict]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by the integer ``key``. ``func`` yields dicts of columns.

    Small groups are batched into one call. The caller must ensure that every group fits in a single task.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in _rebatch_by_group(batches, key):
            yield from func(batch)

    return _map_in_arrow(
        df.repartition(key).sortWithinPartitions(key), apply, schema_ddl
    )


def numbers(batch: pa.RecordBatch | pa.StructArray, *names: str) -> list[np.ndarray]:
    get_column = batch.field if isinstance(batch, pa.StructArray) else batch.column
    return [get_column(name).to_numpy(zero_copy_only=False) for name in names]


def struct(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _map_in_arrow(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    schema_ddl: str,
) -> DataFrame:
    schema = DataType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(
                {name: columns[name] for name in arrow_schema.names}
            ).cast(arrow_schema)

    return df.mapInArrow(apply, schema)


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes, last_key = [], 0.0, None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        row_bytes = batch.nbytes / len(batch)
        offset = 0
        for start, end in pairwise(run_bounds(keys).tolist()):
            if buffered_bytes >= PART_BYTES and keys[start] != last_key:
                yield pa.concat_batches([*buffer, batch[offset:start]])
                buffer, buffered_bytes, offset = [], 0.0, start
            buffered_bytes = buffered_bytes + (end - start) * row_bytes
            last_key = keys[start]
        buffer.append(batch[offset:])
    if buffer:
        yield pa.concat_batches(buffer)
