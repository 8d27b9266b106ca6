"""Score text quality with a sparse ensemble of interpretable rules."""

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, exp, lit, when, xxhash64

from cohortspark.llm.kernels.rule_fitting import (
    Condition,
    Path,
    deduplicate_rules,
    fit_lasso_logistic,
    fit_tree_paths,
)
from cohortspark.llm.kernels.text_statistics import STATISTICS, compute_statistics
from cohortspark.llm.kernels.texts import Texts
from cohortspark.llm.support.batches import struct, batched_text_udf
from cohortspark.llm.support.rows import temp_column_name, text_bytes


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log odds of label 1 are the ``intercept`` plus the weights of all matching rules."""

    intercept: float
    rules: tuple[tuple[float, Path], ...] = ()

    def compile(self, statistics: Column) -> Column:
        """Return the probability of label 1 as a native Spark expression over :func:`text_statistics`."""

        def compile_condition(condition: Condition) -> Column:
            value = statistics[STATISTICS[condition.feature]]
            return value > condition.cut if condition.above else value <= condition.cut

        terms = [lit(self.intercept)]
        terms += [
            when(reduce(and_, map(compile_condition, path)), weight).otherwise(0.0)
            for weight, path in self.rules
        ]
        # Sum pairwise to keep the expression tree shallow even with many rules.
        while len(terms) > 1:
            terms = [*terms[2:], terms[0] + terms[1]]
        return 1 / (1 + exp(-terms[0]))

    def __str__(self) -> str:
        lines = [f"{self.intercept:+.3f} always"]
        for weight, path in self.rules:
            conditions = (
                f"{STATISTICS[feature]} {'>' if above else '<='} {threshold:.4g}"
                for feature, above, threshold in path
            )
            lines.append(f"{weight:+.3f} if {' and '.join(conditions)}")
        return "\n".join(lines)


def text_statistics(text_column: str) -> Column:
    """Return a struct of lengths, character ratios and repetition ratios for the full text. All are 0 for null text."""

    def compute_batch_statistics(texts: pa.Array) -> pa.StructArray:
        return struct(**compute_statistics(Texts.of(texts)))

    return batched_text_udf(
        compute_batch_statistics, ", ".join(f"{name} double" for name in STATISTICS)
    )(text_bytes(text_column))


def fit_rules(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    max_examples: int = 20_000,
    trees: int = 40,
    depth: int = 3,
    penalty: float = 5e-4,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble on the text of documents labelled 0 or 1.

    Candidate rules are extracted from boosted tree paths, and lasso logistic regression with the given ``penalty``
    selects a sparse subset. Training uses at most ``max_examples`` labelled documents, sampled by id hash.

    Null ids and other label values are ignored. Duplicate labels count once, and an id with both labels counts toward
    both classes. With fewer than two classes, the model has no rules and predicts the smoothed proportion of label 1.
    """
    typed_labels = labels.select(
        col(id_column).cast("long"), col(label_column).cast("double")
    ).toDF("id", "label")
    texts = docs.select(col(id_column).cast("long"), text_column).toDF("id", "text")
    valid_labels = (
        typed_labels.filter(col("label").isin(0, 1))
        .join(texts, "id", "left_semi")
        .distinct()
    )
    sample_order = [xxhash64("id", lit(seed)), "id", "label"]
    # The limit bounds the size of the broadcast.
    examples = texts.join(
        broadcast(valid_labels.orderBy(*sample_order).limit(max_examples)), "id"
    )
    example_statistics = examples.select(
        "id", "label", text_statistics("text").alias("statistics")
    )
    sample = (
        example_statistics.orderBy(*sample_order, "statistics")
        .limit(max_examples)
        .select("label", "statistics.*")
        .toArrow()
    )

    targets = sample["label"].to_numpy()
    baseline_model = RuleEnsemble(
        math.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1))
    )
    if len(set(targets)) < 2:
        return baseline_model
    features = np.column_stack([sample[name].to_numpy() for name in STATISTICS])
    paths, rule_indicators = deduplicate_rules(
        fit_tree_paths(features, targets, trees, depth, seed), features
    )
    if not paths:
        return baseline_model
    intercept, weights = fit_lasso_logistic(rule_indicators, targets, penalty)
    rules = [(weight, path) for weight, path in zip(weights.tolist(), paths) if weight]
    return RuleEnsemble(intercept, tuple(sorted(rules, key=lambda rule: -abs(rule[0]))))


def score_quality(
    docs: DataFrame,
    model: RuleEnsemble,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``score`` between 0 and 1 and a ``predicted`` label: 1 if the score is at least ``threshold``, otherwise 0.

    Scores depend only on the text, so duplicate rows get the same score. Null text is scored as empty text.
    Texts are never truncated, other columns pass through, and empty input produces empty output.
    """
    statistics_column = temp_column_name("statistics")
    docs_with_statistics = docs.withColumn(
        statistics_column, text_statistics(text_column)
    )
    scored_docs = docs_with_statistics.withColumn(
        "score", model.compile(col(statistics_column))
    )
    return scored_docs.withColumn(
        "predicted", (col("score") >= threshold).cast("int")
    ).drop(statistics_column)
