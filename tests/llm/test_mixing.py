from collections import Counter

import pytest

from cohortspark.llm import mixing
from cohortspark.llm.mixing import MixConfig, mix, plan_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import (
    executed_plan,
    create_df,
    max_task_row_fraction,
    collect_tuples,
)

SCHEMA = "doc_id long, text string, source string"
SOURCES = ["web"] * 12 + ["Books", "é", "😀", "￿", "", None, "wiki", "wiki"]
ROWS = [
    *(
        (
            n,
            generate_text(n, 1 + n % 50).replace(" ", "\n\t", 3),
            SOURCES[n % len(SOURCES)],
        )
        for n in range(400)
    ),
    *((500 + n, text, "web") for n, text in enumerate(EDGE_CASE_TEXTS)),
    *[(600, "again and again", "repeats")] * 9,
    (601, generate_text(1, 20_000), "long"),
    (602, None, "blank"),
    (None, "no id", "wiki"),
]
RECIPE = MixConfig((3, 1, 2), total=1.5, max_epochs=2)


@pytest.fixture(scope="module")
def docs(spark):
    return with_conflicting_columns(
        create_df(spark, SCHEMA, ROWS),
        "SIZE",
        "target",
        "taken",
        "epoch",
        "running_total",
    )


def sum_by_source(rows: list[dict], value_fn) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row["source"]] += value_fn(row)
    return totals


def redistribute_targets(
    sizes: Counter, weights: dict, total: float, max_epochs: float
) -> dict:
    capped = {}
    while True:
        remaining, weight_sum = total * sizes.total() - sum(capped.values()), sum(
            weights[name] for name in sizes.keys() - capped
        )
        targets = {
            name: remaining * weights[name] / weight_sum
            for name in sizes.keys() - capped
        }
        newly_capped = {
            name: max_epochs * sizes[name]
            for name in targets
            if targets[name] > max_epochs * sizes[name]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def test_each_source_gets_exact_budget_regardless_of_partitioning(docs, configure):
    planned_df = plan_mix(docs, RECIPE)
    rows = by_id(planned_df)
    sizes = sum_by_source(rows, lambda row: len(words_of(row["text"])))
    sources = sorted(sizes, key=lambda name: (name is None, name))
    targets = redistribute_targets(
        sizes, {name: (3, 1, 2)[n % 3] for n, name in enumerate(sources)}, 1.5, 2
    )

    assert len(rows) == len(ROWS)
    for row in rows:
        assert (row["size"], row["source_size"]) == (
            len(words_of(row["text"])),
            sizes[row["source"]],
        )
        assert (
            row["target"] == pytest.approx(targets[row["source"]])
            and 0 <= row["taken"] <= 2 * row["size"]
        )
    assert sum_by_source(rows, lambda row: row["taken"]) == pytest.approx(
        targets, abs=0.5
    )
    assert (
        max(
            sum_by_source(
                rows, lambda row: row["taken"] % max(row["size"], 1) > 0
            ).values()
        )
        == 1
    )
    assert not any(
        operator in executed_plan(planned_df)
        for operator in ("Python", "Pandas", "MapInArrow")
    )

    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    repartitioned_rows = by_id(plan_mix(docs.repartition(5), RECIPE))
    expected, actual = (
        Counter((row["doc_id"], row["taken"]) for row in run)
        for run in (rows, repartitioned_rows)
    )
    assert expected == actual


def test_output_word_counts_match_source_budgets(docs):
    weights = {"web": 2, "long": 3, "repeats": 0.01, None: 0.25}
    rows = by_id(mix(docs, MixConfig(weights, total=0.8, max_epochs=3.5)))
    sizes = sum_by_source(by_id(docs), lambda row: len(words_of(row["text"])))
    targets = redistribute_targets(sizes, Counter(weights), 0.8, 3.5)
    word_counts = sum_by_source(rows, lambda row: len(words_of(row["text"])))
    assert word_counts == pytest.approx(
        {name: targets[name] for name in weights}, abs=0.5
    )
    texts = {doc_id: text for doc_id, text, _ in ROWS}
    assert all(texts[row["doc_id"]].startswith(row["text"]) for row in rows)
    assert max(row["epoch"] for row in rows) == 3


def test_shuffles_texts_only_when_sources_exceed_broadcast_limit(
    docs, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    distinct_df = docs.where("doc_id <> 600")
    broadcast_df = mix(distinct_df, RECIPE)
    monkeypatch.setattr(mixing, "MAX_BROADCAST_SOURCES", 3)
    shuffled_df = mix(distinct_df, RECIPE)
    assert "hashpartitioning" not in executed_plan(
        broadcast_df
    ) and "Broadcast" not in executed_plan(shuffled_df)
    columns = ("doc_id", "epoch", "text", "size", "taken", "shortened")
    assert collect_tuples(broadcast_df, *columns) == collect_tuples(
        shuffled_df, *columns
    )
    assert all(
        shortened == (taken < size)
        for *_, size, taken, shortened in collect_tuples(broadcast_df, *columns)
    )


def test_budget_cutoff_among_many_duplicates_is_exact_and_avoids_skew(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    duplicates_df = with_conflicting_columns(
        create_df(spark, SCHEMA, [(None, "one two three", None)] * 8000),
        "row_no",
        "_slice",
        "group",
    )
    planned_df = plan_mix(
        duplicates_df, MixConfig((1,), total=36_001 / 24_000, max_epochs=2)
    )
    assert Counter(row["taken"] for row in by_id(planned_df)) == {
        6: 4000,
        4: 1,
        3: 3999,
    }
    assert max_task_row_fraction(planned_df.where("taken > 0")) < 0.3


def test_handles_empty_table_and_rejects_invalid_weights(spark):
    assert mix(create_df(spark, SCHEMA, []), RECIPE).collect() == []
    for weights in ((), (1, -1)):
        with pytest.raises(ValueError):
            MixConfig(weights)
