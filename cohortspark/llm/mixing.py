"""Mix corpus sources according to target weights, using only DataFrame operations."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    call_function,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    isnull,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    split,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from cohortspark.llm.support.rows import (
    join_results,
    digest,
    null_safe_id,
    temp_column_name,
)
from cohortspark.llm.support.steps import materialize, materialize_with_count
from cohortspark.operators.ordering import number_rows, running_total

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
# Each source's cutoff is under 200 bytes. Above this limit, use a shuffle join and let AQE split skewed partitions.
MAX_BROADCAST_SOURCES = 100_000
_SORT_KEY = ["lot", "id", "version"]


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling limits for a data mix.

    ``weights`` maps source names to weights; unlisted sources get weight 0. A sequence of weights is instead
    assigned round-robin to the sources in code-point order, nulls last. The word budget, ``total`` times the corpus
    word count, is allocated by weight. Each source is capped at ``max_epochs`` epochs, and any shortfall is
    redistributed to the other sources. ``seed`` controls which documents are sampled for the final, partial epoch.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self):
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.total, self.max_epochs) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its numbers can be negative"
            )


def source_targets(source_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Add the ``target`` word count to a DataFrame with one row per ``source`` and its ``source_size``.

    Uses water-filling: each target is a common level times the source's weight, capped at its limit. Each
    candidate level assumes that the earliest sources to saturate are capped and the rest share the remaining
    budget. No candidate overestimates the level and one is exact, so the level is their maximum.
    """
    weighted_sources = _assign_weights(source_sizes, config.weights).withColumn(
        "limit", col("source_size") * float(config.max_epochs)
    )
    weighted_sources = materialize(
        weighted_sources.select("source", "source_size", "weight", "limit")
    )
    total_words = weighted_sources.agg(F.sum("source_size")).first()[0] or 0

    active_sources = weighted_sources.filter("weight > 0").withColumn(
        "full_at", col("limit") / col("weight")
    )
    level_totals = active_sources.groupBy("full_at").agg(
        F.sum("limit").alias("limit"), F.sum("weight").alias("weight")
    )
    prefix_sums = running_total(
        level_totals.unpivot("full_at", ["limit", "weight"], "of", "amount"),
        ["of"],
        ["full_at"],
        "amount",
    )
    preceding_total = col("running_total") - col("amount")
    candidates = prefix_sums.groupBy("full_at").agg(
        F.max(
            when(col("of") == "limit", config.total * total_words - preceding_total)
        ).alias("words_left"),
        F.max(when(col("of") == "weight", col("group_total") - preceding_total)).alias(
            "weight_left"
        ),
    )
    level = (
        candidates.agg(F.max(try_divide("words_left", "weight_left"))).first()[0] or 0.0
    )
    return weighted_sources.select(
        "source", "source_size", least("limit", col("weight") * level).alias("target")
    )


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Add each row's word count (``size``), ``source_size``, ``target`` and allocated word count (``taken``).

    Documents are range-sorted within each source by a pseudorandom hash key, so prefix sums of their sizes
    are computed in parallel even for very large sources. A source's budget is its rounded target, split into
    full epochs and a remainder whose exact cutoff is found in the prefix sums. One document per source may
    therefore be partially included. The result is independent of row order and partitioning.

    Null is treated as a regular source, and null text has size 0. Duplicate rows are counted separately.
    Texts of any length are read in full, other columns pass through, and empty input produces empty output.
    """
    allocated_docs, allocation_column = _with_allocations(
        docs, config, id_column, text_column, source_column
    )
    output_columns = {
        name: col(allocation_column)[name] for name in ("source_size", "target")
    }
    allocated_words = (
        col(allocation_column)["whole_epochs"] * col("size")
        + col(allocation_column)["part"]
    )
    return (
        allocated_docs.withColumn("size", _size(text_column))
        .withColumns({**output_columns, "taken": allocated_words})
        .drop(allocation_column)
    )


def mix(
    docs: DataFrame,
    config: MixConfig,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return the rows selected by :func:`plan_mix`, once per 1-based ``epoch``, with per-epoch ``size`` and ``taken``.

    Partially included text is truncated after its last allocated word and flagged ``shortened``. Rows with no words are dropped.
    """
    allocated_docs, allocation_column = _with_allocations(
        docs, config, id_column, text_column, source_column
    )
    whole_epochs = col(allocation_column)["whole_epochs"]
    partial_words = col(allocation_column)["part"]
    epoch_count = whole_epochs + (partial_words > 0).cast("long")
    selected_docs = allocated_docs.filter(
        (epoch_count > 0) & col(text_column).rlike(WORD_PATTERN)
    ).withColumn("size", _size(text_column))
    is_truncated = col("epoch") > whole_epochs
    output_columns = {
        text_column: when(
            is_truncated, _first_words(text_column, partial_words.cast("int"))
        ).otherwise(col(text_column)),
        "taken": when(is_truncated, partial_words).otherwise(col("size")),
        "shortened": is_truncated,
    }
    return (
        selected_docs.withColumn("epoch", explode(sequence(lit(1), epoch_count)))
        .withColumns(output_columns)
        .drop(allocation_column)
    )


def _with_allocations(
    docs: DataFrame,
    config: MixConfig,
    id_column: str,
    text_column: str,
    source_column: str,
) -> tuple[DataFrame, str]:
    """Return ``docs`` with an allocation struct (``whole_epochs`` plus ``part`` extra words), and that column's name.

    Each row only compares its pseudorandom sort key with its source's cutoff, which avoids shuffling the text.
    """
    row_id = null_safe_id(id_column)
    version = xxhash64(text_column, isnull(source_column), source_column)
    sample_hash = xxhash64(row_id, version, lit(config.seed))
    sort_key = struct(
        sample_hash.alias("lot"), row_id.alias("id"), version.alias("version")
    )
    # Wrap the source in a struct so that null groups and sorts like any other value.
    source = struct(
        isnull(source_column).alias("missing"),
        col(source_column).cast("string").alias("name"),
    )
    doc_sizes = docs.select(source, sort_key, _size(text_column)).toDF(
        "source", "place", "size"
    )
    cutoffs, has_duplicates_at_cutoff = _find_cutoffs(doc_sizes, config)

    allocation_column = temp_column_name("plan")
    copy_column = temp_column_name("copy")
    docs_with_cutoffs = join_results(
        docs,
        {"source_key": _source_key(source)},
        cutoffs.withColumnRenamed("cut", allocation_column),
    )
    cutoff = col(allocation_column)
    numbered_docs = docs_with_cutoffs.withColumn(copy_column, lit(0))
    if has_duplicates_at_cutoff:
        is_cutoff_duplicate = coalesce(
            cutoff["among_copies"] & (sort_key == cutoff["last"]["place"]), lit(False)
        )
        numbered_docs = numbered_docs.filter(~is_cutoff_duplicate).union(
            _number_copies(
                docs_with_cutoffs.filter(is_cutoff_duplicate), source, copy_column
            )
        )

    row_position = struct(
        sort_key.alias("place"), col(copy_column).cast("long").alias("copy")
    )
    cutoff_position = cutoff["last"]
    allocation = struct(
        cutoff["source_size"].alias("source_size"),
        cutoff["target"].alias("target"),
        (cutoff["epochs"] + when(row_position < cutoff_position, 1).otherwise(0)).alias(
            "whole_epochs"
        ),
        when(row_position == cutoff_position, cutoff["part"])
        .otherwise(0)
        .alias("part"),
    )
    return (
        numbered_docs.withColumn(allocation_column, allocation).drop(copy_column),
        allocation_column,
    )


def _find_cutoffs(doc_sizes: DataFrame, config: MixConfig) -> tuple[DataFrame, bool]:
    """Return the cutoff (``cut``) for each ``source_key``, and whether any cutoff falls within duplicate rows.

    After its full ``epochs``, a source is read up to the row at ``last`` (sort key and copy index), which contributes ``part`` words.
    """
    duplicate_groups = doc_sizes.select("source", "place.*", "size").groupBy(
        "source", *_SORT_KEY, "size"
    )
    word_counts = materialize(duplicate_groups.agg(F.sum("size").alias("words")))
    source_sizes, source_count = materialize_with_count(
        word_counts.groupBy("source").agg(F.sum("words").alias("source_size"))
    )

    def broadcast_if_small(df: DataFrame) -> DataFrame:
        return broadcast(df) if source_count <= MAX_BROADCAST_SOURCES else df

    source_key = _source_key(col("source")).alias("source_key")
    epochs, remainder = _divmod(
        F.round("target").cast("long"), greatest("source_size", lit(1))
    )
    targets = source_targets(source_sizes, config)
    budgets = targets.select(
        source_key,
        "source_size",
        "target",
        epochs.alias("epochs"),
        remainder.alias("rest"),
    )

    prefix_sums = running_total(
        word_counts.select(source_key, *_SORT_KEY, "size", "words"),
        ["source_key"],
        _SORT_KEY,
        "words",
    )
    remaining_words = col("rest") - col("running_total") + col("words")
    copy_index, partial_words = _divmod(remaining_words, col("size"))
    cutoff_rows = prefix_sums.join(broadcast_if_small(budgets), "source_key").filter(
        (remaining_words >= 0) & (remaining_words < col("words"))
    )
    cutoff_positions = cutoff_rows.select(
        "source_key",
        struct(struct(*_SORT_KEY).alias("place"), copy_index.alias("copy")).alias(
            "last"
        ),
        partial_words.alias("part"),
        (col("words") > col("size")).alias("among_copies"),
    )
    cutoffs, duplicate_cutoff_count = materialize_with_count(
        budgets.join(cutoff_positions, "source_key", "left"), col("among_copies")
    )
    cutoff = struct("source_size", "target", "epochs", "last", "part", "among_copies")
    return (
        broadcast_if_small(cutoffs.select("source_key", cutoff.alias("cut"))),
        duplicate_cutoff_count > 0,
    )


def _number_copies(rows: DataFrame, group_key: Column, name: str) -> DataFrame:
    """Assign 0-based row numbers within each group in parallel. Materializing keeps the tie-breaker ids stable."""
    rows_with_ids = materialize(
        rows.select(group_key, monotonically_increasing_id(), struct("*")).toDF(
            "group", "serial", "row"
        )
    )
    return number_rows(rows_with_ids, ["group"], ["serial"]).select(
        "row.*", (col("row_no") - 1).alias(name)
    )


def _size(text_column: str) -> Column:
    return zeroifnull(regexp_count(text_column, lit(WORD_PATTERN))).cast("long")


def _source_key(source: Column) -> Column:
    return digest(concat_ws(":", source["missing"], source["name"]))


def _divmod(dividend: Column, divisor: Column) -> tuple[Column, Column]:
    return call_function("div", dividend, divisor), dividend % divisor


def _assign_weights(
    source_sizes: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weights_by_name = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        lookup = map_from_arrays(
            lit(list(weights_by_name)), lit(list(weights_by_name.values()))
        ).cast("map<string, double>")
        weight = when(col("source.missing"), float(weights.get(None, 0)))
        return source_sizes.withColumn(
            "weight",
            weight.otherwise(zeroifnull(try_element_at(lookup, "source.name"))),
        )
    weight_index = ((col("row_no") - 1) % len(weights)).cast("int")
    return number_rows(source_sizes, [], ["source"]).withColumn(
        "weight", get(lit(list(map(float, weights))), weight_index)
    )


def _first_words(text_column: str, count: Column) -> Column:
    return array_join(
        F.slice(split(text_column, lit(_WORD_END_PATTERN), count + 1), 1, count), ""
    )
