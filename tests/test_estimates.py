"""Test sketch accuracy against exact counts and evaluate models on held-out data."""

import math
import random
from collections import Counter, defaultdict
from statistics import mean

import pytest

from cohortspark.operators import sketches
from cohortspark.operators.models import DurationModel, VerdictModel
from cohortspark.plans.access.policies import approx_member_reach
from cohortspark.plans.facets.approximate import (
    approx_facet_cardinality,
    approx_facet_percentiles,
    approx_top_terms,
)
from cohortspark.plans.models.predictions import (
    TRAINING_CUTOFF,
    learn_load_duration,
    learn_sample_qc,
)
from tests import brute_force
from tests.roughen import write_dirty_dataset
from tests.support import (
    column,
    collect_dicts,
    create_df,
    read_rows,
    collect_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def data_dir(spark, data_root, tmp_path_factory):
    return write_dirty_dataset(
        str(data_root / "sf0.01"), tmp_path_factory.mktemp("roughened")
    )


@pytest.fixture(scope="module")
def visible(data_dir):
    return brute_force.get_visible_documents(
        read_rows(data_dir, "sample_docs"), read_rows(data_dir, "policies")
    )


def test_approx_cardinality_is_within_tolerance(spark, data_dir, visible):
    rows = collect_dicts(approx_facet_cardinality(spark, data_dir))
    assert {row["super_population"] for row in rows} == {
        document["super_population"] for document in visible
    } - {None}
    for row in rows:
        group = [
            document
            for document in visible
            if document["super_population"] == row["super_population"]
        ]
        families = {document["family_id"] for document in group} - {None}
        words = {
            word
            for document in group
            for word in brute_force.tokenize(document["notes"])
        }
        assert row["doc_count"] == len(group)
        assert row["approx_families"] == pytest.approx(len(families), rel=0.03, abs=1)
        assert row["approx_words"] == pytest.approx(len(words), rel=0.03, abs=1)


def test_approx_cardinality_ignores_nulls_and_counts_empty_strings(spark):
    documents = create_df(
        spark,
        "kind string, name string, tags array<string>",
        [("a", None, None), ("b", "", [None, "x", "x"])],
    )
    counts_df = sketches.approx_cardinality(
        documents, ["kind"], names="name", labels="tags"
    )
    assert collect_tuples(counts_df) == [("a", 1, 0, 0), ("b", 1, 1, 1)]


def test_approx_percentiles_are_within_rank_error(spark, data_dir, visible):
    sizes_by_format = defaultdict(list)
    for file in (
        file for document in visible for file in document["data_files"] or [] if file
    ):
        if file["file_format"] is not None and file["size_bytes"] is not None:
            sizes_by_format[file["file_format"]].append(file["size_bytes"])
    rows = collect_dicts(approx_facet_percentiles(spark, data_dir))
    assert len(rows) == 7 * len(sizes_by_format)
    for row in rows:
        values = sizes_by_format[row["file_format"]]
        assert row["value_count"] == len(values)
        assert (
            sum(value < row["approx_bytes"] for value in values)
            <= (row["pct"] + 0.1) * len(values) / 100 + 1
        )
        assert (
            sum(value <= row["approx_bytes"] for value in values)
            >= (row["pct"] - 0.1) * len(values) / 100 - 1
        )


def test_approx_member_reach_is_within_tolerance(spark, data_dir):
    documents = read_rows(data_dir, "sample_docs")
    policies = read_rows(data_dir, "policies")
    rows_by_member = {
        row["member_email"]: row
        for row in collect_dicts(approx_member_reach(spark, data_dir))
    }
    non_empty_snapshots = {
        snapshot
        for document in documents
        for snapshot in document["snapshot_ids"] or []
    }
    for member, snapshots in brute_force.get_readable_snapshots(policies).items():
        if visible_documents := brute_force.get_visible_documents(
            documents, policies, member
        ):
            row = rows_by_member.pop(member)
            assert row["snapshot_count"] == len(snapshots & non_empty_snapshots)
            assert row["approx_docs"] == pytest.approx(
                len(visible_documents), rel=0.03, abs=1
            )
            assert row["approx_families"] == pytest.approx(
                len({document["family_id"] for document in visible_documents} - {None}),
                rel=0.03,
                abs=1,
            )
    assert not rows_by_member


def assert_frequency_estimates(
    estimates: dict, exact_counts: Counter, document_count: int
) -> None:
    assert {
        term for term, count in exact_counts.items() if count >= 0.01 * document_count
    } <= set(estimates)
    for term, estimate in estimates.items():
        assert exact_counts[term] >= 0.009 * document_count
        assert 0 <= exact_counts[term] - estimate <= 0.001 * document_count


def test_top_terms_are_within_error_bounds(spark, data_dir, visible):
    counts = Counter(
        word
        for document in visible
        for word in set(brute_force.tokenize(document["notes"]))
    )
    assert_frequency_estimates(
        dict(collect_tuples(approx_top_terms(spark, data_dir))), counts, len(visible)
    )


def test_top_terms_are_within_error_bounds_when_batches_prune_rare_terms(spark):
    rng = random.Random(5)
    tag_lists = [
        [str(int(rng.paretovariate(0.4))) for _ in range(rng.randrange(12))]
        for _ in range(30_000)
    ]
    documents = create_df(
        spark, "tags array<string>", [(tags,) for tags in tag_lists]
    ).repartition(6)
    counts = Counter(tag for tags in tag_lists for tag in set(tags))
    assert_frequency_estimates(
        dict(collect_tuples(sketches.frequent_terms(documents, "tags"))),
        counts,
        len(tag_lists),
    )


def test_duration_model_beats_mean_baseline_without_temporal_leakage(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.01")
    loads = read_rows(data_dir, "file_loads")
    catalog = read_rows(data_dir, "file_catalog")
    training_loads = [
        load
        for load in loads
        if load["file_id"]
        and load["completed_at"]
        and load["submitted_at"] < TRAINING_CUTOFF
    ]
    baseline_seconds = mean(
        (load["completed_at"] - load["submitted_at"]).total_seconds()
        for load in training_loads
    )
    rows = collect_dicts(learn_load_duration(spark, data_dir))
    mean_absolute_error = mean(
        abs(row["predicted_seconds"] - row["actual_seconds"]) for row in rows
    )
    assert mean_absolute_error <= 0.25 * mean(
        abs(baseline_seconds - row["actual_seconds"]) for row in rows
    )

    for load in loads:
        if load["completed_at"] and load["submitted_at"] >= TRAINING_CUTOFF:
            load["completed_at"] += load["completed_at"] - load["submitted_at"]
    rerun_df = learn_load_duration(
        spark, write_tables(tmp_path, file_loads=loads, file_catalog=catalog)
    )
    assert collect_tuples(rerun_df, "line_id", "predicted_seconds") == sorted(
        (row["line_id"], row["predicted_seconds"]) for row in rows
    )


@pytest.mark.parametrize(
    "loads",
    [
        [],
        [(0, 3.0)],
        [(5, 2.0), (5, 8.0)],
        [(1, 90.0), (10**12, 1.0)],
        [(10**6, 1.0), (2 * 10**6, 900.0)],
    ],
)
def test_durations_are_finite_and_non_negative_with_degenerate_training_data(
    spark, loads
):
    model = DurationModel.fit(
        create_df(spark, "size_bytes bigint, seconds double", loads)
    )
    sizes_df = create_df(spark, "size_bytes bigint", [(-1,), (0,), (10**15,)])
    assert all(
        math.isfinite(seconds) and seconds >= 0
        for seconds in column(sizes_df.withColumn("s", model.seconds()), "s")
    )


def test_duration_model_is_robust_to_outliers(spark):
    loads = [
        (size, 20 + size / 1e6)
        for size in (10**power for power in range(4, 11))
        for _ in range(30)
    ]
    model = DurationModel.fit(
        create_df(
            spark,
            "size_bytes bigint, seconds double",
            [*loads, (10**17, 0.001), (0, 1e9)],
        )
    )
    assert (model.overhead_seconds, model.seconds_per_byte) == pytest.approx((20, 1e-6))


def test_qc_model_meets_holdout_auc_threshold_without_label_leakage(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.01")
    rows = collect_dicts(learn_sample_qc(spark, data_dir))
    positive_scores, negative_scores = (
        [row["pass_probability"] for row in rows if row["lc_passed_qc"] is label]
        for label in (True, False)
    )
    assert (
        mean((a > b) + (a == b) / 2 for a in positive_scores for b in negative_scores)
        >= 0.82
    )

    samples = read_rows(data_dir, "sample_info")
    id_counts = Counter(sample["sample_id"] for sample in samples)
    scored = [s for s in samples if s["sample_id"] and id_counts[s["sample_id"]] == 1]
    scored = [
        s for s in scored if s["sample_id"][-1] in "05" or s["lc_passed_qc"] is None
    ]
    splits = {
        sample["sample_id"]: "unlabelled" if sample["lc_passed_qc"] is None else "test"
        for sample in scored
    }
    assert {row["sample_id"]: row["split_name"] for row in rows} == splits

    for sample in scored:
        sample["lc_passed_qc"] = (
            None if sample["lc_passed_qc"] is None else not sample["lc_passed_qc"]
        )
    rerun_df = learn_sample_qc(spark, write_tables(tmp_path, sample_info=samples[::-1]))
    assert collect_tuples(rerun_df, "sample_id", "pass_probability") == sorted(
        (row["sample_id"], row["pass_probability"]) for row in rows
    )


@pytest.mark.parametrize(
    "samples",
    [
        [],
        [(True, 1.0)],
        [(True, None), (False, None)],
        [(True, 9.0), (False, 0.0), (False, -2.0)],
    ],
)
def test_probabilities_stay_in_range_with_degenerate_training_data(spark, samples):
    model = VerdictModel.fit(
        create_df(spark, "passed boolean, depth double", samples), "passed", ["depth"]
    )
    features_df = create_df(spark, "depth double", [(None,), (-1.0,), (0.0,), (1e300,)])
    assert all(
        0 < probability < 1
        for probability in column(features_df.withColumn("p", model.probability()), "p")
    )
