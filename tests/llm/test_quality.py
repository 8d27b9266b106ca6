import numpy as np
import pyarrow as pa
import pytest

from cohortspark.llm.kernels.rule_fitting import fit_lasso_logistic, sigmoid
from cohortspark.llm.kernels.text_statistics import STATISTICS, compute_statistics
from cohortspark.llm.kernels.texts import Texts
from cohortspark.llm.quality import fit_rules, score_quality
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df

LABEL_SCHEMA = "doc_id long, quality int"
# Synthetic corruptions: inserted symbols, uppercase text and repeated words.
TEXT_CORRUPTIONS = [
    lambda text: text.replace(" ", "## "),
    str.upper,
    lambda text: " ".join(sorted(text.split()[:8] * 9)),
]
TEXTS = [
    (
        TEXT_CORRUPTIONS[n % 3](generate_text(n, 20 + n % 70))
        if n % 4 == 0
        else generate_text(n, 20 + n % 70)
    )
    for n in range(400)
]


def test_small_compiled_rule_set_classifies_unseen_texts(spark):
    texts = [*TEXTS, generate_text(1, 50_000), *EDGE_CASE_TEXTS]
    docs = with_conflicting_columns(
        documents(spark, texts), "SCORE", "predicted", "statistics", "label", "quality"
    )
    labels = create_df(
        spark,
        LABEL_SCHEMA,
        [(n, int(n % 4 > 0)) for n in range(250)] * 2
        + [(None, 0), (1, None), (9999, 0)],
    )
    model = fit_rules(docs, labels, max_examples=200)
    rows = by_id(score_quality(docs, model))
    assert (
        np.mean(
            [
                row["predicted"] == (n % 4 > 0)
                for n, row in enumerate(rows[250:400], 250)
            ]
        )
        >= 0.98
    )
    assert (
        0 < len(model.rules) <= 30
        and len(str(model).splitlines()) == len(model.rules) + 1
    )
    assert model == fit_rules(
        docs.repartition(3), labels.repartition(2), max_examples=200
    )

    stats = compute_statistics(Texts.of(pa.array(texts)))
    features = np.column_stack([stats[name] for name in STATISTICS])
    margins = sum(
        weight * np.all([condition.holds(features) for condition in conditions], axis=0)
        for weight, conditions in model.rules
    )
    assert [row["score"] for row in rows] == pytest.approx(
        sigmoid(model.intercept + margins)
    )
    assert rows[401]["score"] == rows[402]["score"]


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(1, 1), (2, 1)], 0.8), ([(2, 0), (2, 1)], 0.5)]
)
def test_score_falls_back_to_prior_without_training_signal(spark, labels, score):
    docs = create_df(
        spark, DOCUMENT_SCHEMA, [(1, "same"), (1, "same"), (2, None), (None, "no id")]
    )
    model = fit_rules(docs, create_df(spark, LABEL_SCHEMA, labels))
    assert [
        row["score"] for row in score_quality(docs, model).collect()
    ] == pytest.approx([score] * 4)


def test_empty_table(spark):
    empty_df = documents(spark, [])
    assert (
        score_quality(
            empty_df, fit_rules(empty_df, create_df(spark, LABEL_SCHEMA, [(1, 1)]))
        ).collect()
        == []
    )


def test_text_statistics_match_known_values():
    stats = compute_statistics(
        Texts.of(pa.array(["go", "go go A!\n\ngo go A!\n# 7.", None]))
    )
    expected = {
        **{
            "words": 8,
            "lines": 3,
            "bytes_per_word": 15 / 8,
            "words_per_line": 8 / 3,
            "short_word_share": 1 / 8,
        },
        **{
            "upper_share": 2 / 23,
            "digit_share": 1 / 23,
            "space_share": 8 / 23,
            "stop_share": 1 / 23,
        },
        **{"exclamation_share": 2 / 23, "symbol_share": 1 / 23, "stutter_share": 2 / 8},
        **{
            "repeated_word_share": 4 / 8,
            "repeated_trigram_share": 1 / 8,
            "repeated_line_share": 1 / 3,
        },
    }
    assert {name: values[1] for name, values in stats.items()} == pytest.approx(
        expected
    )
    assert not any(values[2] for values in stats.values())


def test_lasso_fit_satisfies_optimality_conditions():
    rng, penalty = np.random.default_rng(0), 0.02
    features = rng.random((12, 2000)) < 0.4
    labels = (rng.random(2000) < sigmoid(3.0 * features[0] - 2.0 * features[1])).astype(
        float
    )
    intercept, weights = fit_lasso_logistic(features, labels, penalty)
    gradient = (
        features @ (sigmoid(intercept + weights @ features) - labels) / len(labels)
    )
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert (
        gradient[:2] == pytest.approx([-penalty, penalty], abs=1e-5)
        and abs(gradient[2:]).max() < penalty
    )
