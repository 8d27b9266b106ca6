"""Deduplicate repeated blocks of lines using content-defined chunking."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_list,
    element_at,
    flatten,
    get,
    inline,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from cohortspark.functions.arrays import coalesce_to_empty_array, evaluate_once
from cohortspark.llm.support.rows import (
    join_results,
    document_key,
    temp_column_name,
    expand_struct,
)
from cohortspark.llm.support.steps import materialize


def line_chunks(
    lines: Column, context: int = 2, radius: int = 1, max_lines: int = 64
) -> Column:
    """Split an array of lines into chunks, each a struct of its 1-based ``first`` line and line ``count`` (at least 2).

    A cyclic polynomial rolling hash covers the last ``context`` lines, and a chunk ends where that hash is
    a strict local minimum within ``radius`` lines. A block therefore gets the same boundaries regardless of
    its offset, with chunks averaging ``2 * radius + 1`` lines. Runs of identical lines have no local minimum
    and are split every ``max_lines`` lines. A single line produces no chunks.
    """
    if not (0 < context <= 64 and radius > 0 and max_lines > 1):
        raise ValueError(
            "context is 1 to 64, radius at least 1 and max_lines at least 2"
        )

    def compute_rolling_hashes(hashes: Column) -> Column:
        def hash_window(acc: Column, index: Column) -> Column:
            for lag in range(1, context):
                lagged_hash = zeroifnull(get(hashes, index - lag))
                acc = acc.bitwiseXOR(
                    shiftleft(lagged_hash, lag).bitwiseOR(
                        shiftrightunsigned(lagged_hash, 64 - lag)
                    )
                )
            return acc

        return transform(hashes, hash_window)

    def find_boundaries(rolling_hashes: Column) -> Column:
        def is_boundary(line_no: Column) -> Column:
            is_local_min = (line_no >= 2) & (line_no <= size(rolling_hashes) - 2)
            for offset in (*range(-radius, 0), *range(1, radius + 1)):
                is_local_min &= coalesce(
                    get(rolling_hashes, line_no - 1)
                    < get(rolling_hashes, line_no - 1 + offset),
                    lit(True),
                )
            return is_local_min | (line_no == size(rolling_hashes))

        return F.filter(sequence(lit(1), size(rolling_hashes)), is_boundary)

    def build_chunks(boundaries: Column) -> Column:
        def split_segment(end: Column, index: Column) -> Column:
            def build_chunk(start: Column) -> Column:
                count = when(end - start > max_lines + 1, max_lines).otherwise(
                    end - start
                )
                return struct((start + 1).alias("first"), count.alias("count"))

            return transform(
                sequence(
                    zeroifnull(get(boundaries, index - 1)), end - 2, lit(max_lines)
                ),
                build_chunk,
            )

        return flatten(transform(boundaries, split_segment))

    hashes = transform(lines, lambda line: xxhash64(line))
    return coalesce_to_empty_array(
        when(
            size(lines) > 1,
            evaluate_once(
                evaluate_once(
                    evaluate_once(hashes, compute_rolling_hashes), find_boundaries
                ),
                build_chunks,
            ),
        )
    )


def remove_repeated_chunks(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    **chunk_options: int
) -> DataFrame:
    """Deduplicate byte-identical chunks of lines, keeping the first occurrence by document id and position.

    Lines are split on line feeds, and ``chunk_options`` are passed to :func:`line_chunks`. A single repeated
    line is not a chunk and is kept. Duplicates are pre-aggregated to their first occurrence before the shuffle.

    By default a boundary depends on four lines, so a block of under about 6 lines shared by different texts is
    usually kept intact. An 8-line block loses a chunk about 90% of the time, and a block's edges are mostly kept.

    Every row is preserved, with its text replaced by the remaining lines and with ``n_lines`` and
    ``n_removed_lines`` added. Null text stays null and, like empty text, has zero lines. Text with all lines
    removed becomes empty. Rows with the same id and text count as one document and keep the same lines.
    Texts are never truncated, other columns pass through, and empty input produces empty output.
    """
    doc_key = document_key(id_column, text_column)
    retained_column = temp_column_name("kept")
    text = col(text_column).cast("string")

    def extract_chunks(lines: Column) -> Column:
        def with_content(chunk: Column) -> Column:
            return struct(
                chunk.alias("chunk"),
                _content(lines, chunk).cast("binary").alias("content"),
            )

        return transform(line_chunks(lines, **chunk_options), with_content)

    def rebuild_text(lines: Column) -> Column:
        line_count = when(text != "", size(lines)).otherwise(0).cast("long")
        retained_count = aggregate(
            coalesce_to_empty_array(retained_column),
            lit(0),
            lambda acc, chunk: acc + chunk["count"],
        )
        retained_text = array_join(
            transform(
                coalesce_to_empty_array(retained_column),
                lambda chunk: _content(lines, chunk),
            ),
            "\n",
        )
        removed_count = when(line_count > 1, line_count - retained_count).otherwise(0)
        new_text = when(removed_count > 0, retained_text).otherwise(text)
        return struct(
            new_text.alias("text"),
            line_count.alias("n_lines"),
            removed_count.alias("n_removed_lines"),
        )

    keyed_docs = docs.select(*doc_key.values(), text).toDF(*doc_key, "text")
    chunks = keyed_docs.select(
        *doc_key, inline(evaluate_once(split("text", "\n"), extract_chunks))
    )
    # The hash only speeds up the sort; chunk equality is determined by the content bytes.
    first_occurrences = chunks.groupBy(xxhash64("content"), "content").agg(
        F.min(struct(*doc_key, "chunk")).alias("place")
    )
    retained_chunks = materialize(
        first_occurrences.select("place.*")
        .groupBy(*doc_key)
        .agg(sort_array(collect_list("chunk")).alias(retained_column))
    )
    return expand_struct(
        join_results(docs, doc_key, retained_chunks),
        evaluate_once(split(text, "\n"), rebuild_text),
        text=text_column,
    ).drop(retained_column)


def _content(lines: Column, chunk: Column) -> Column:
    """Return a chunk's text. Lines are looked up by index because ``slice`` copies the whole array for every chunk."""
    line_numbers = sequence(chunk["first"], chunk["first"] + chunk["count"] - 1)
    return array_join(
        transform(line_numbers, lambda line_no: element_at(lines, line_no)), "\n"
    )
