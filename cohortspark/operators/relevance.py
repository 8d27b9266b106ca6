"""BM25 relevance scoring (Robertson and Zaragoza, "The Probabilistic Relevance Framework", 2009)."""

import math
from collections.abc import Collection, Hashable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, count_if, lit, when

from cohortspark.functions.text import term_frequency
from cohortspark.operators.fields import Field, find_field

# A (field name, search value) pair.
Term = tuple[str, Hashable]


class Bm25Params(NamedTuple):
    """BM25 parameters: ``k1`` controls term frequency saturation and ``b`` controls length normalization."""

    k1: float = 1.2
    b: float = 0.75


class RelevanceScorer:
    """Scores the terms of a query using corpus statistics collected in a single pass over ``documents``.

    Pass only documents that the member can access, so scores do not leak information about other documents.
    """

    def __init__(
        self,
        documents: DataFrame,
        terms: Collection[Term],
        bm25: Bm25Params = Bm25Params(),
    ):
        self._k1, self._b = bm25
        fields = {name: find_field(documents, name) for name, _ in terms}
        aggregations = {
            ("holding", name, value): count_if(fields[name].equals(value))
            for name, value in terms
        }
        for name, field in fields.items():
            length = array_size(field.values())
            aggregations["having", name] = count_if(length > 0)
            aggregations["length", name] = F.sum(length)
        self._measured = (
            dict(zip(aggregations, documents.agg(*aggregations.values()).collect()[0]))
            if aggregations
            else {}
        )

    def rarity(self, field: Field, value: Hashable) -> float:
        """Return the inverse document frequency (IDF), using the non-negative variant."""
        doc_count = self._measured["having", field.name]
        doc_frequency = self._measured["holding", field.name, value]
        return math.log(1 + (doc_count - doc_frequency + 0.5) / (doc_frequency + 0.5))

    def saturation(self, field: Field, frequency: Column) -> Column:
        """Return the saturated term frequency, normalized by field length."""
        mean_length = (self._measured["length", field.name] or 1) / (
            self._measured["having", field.name] or 1
        )
        length_norm = 1 - self._b + self._b * array_size(field.column) / mean_length
        return when(
            frequency > 0,
            frequency * (self._k1 + 1) / (frequency + self._k1 * length_norm),
        ).otherwise(0.0)

    def score(self, field: Field, value: Hashable) -> Column:
        """Return the BM25 score of a term. Keyword fields have no term frequency and are scored by IDF alone."""
        if not field.is_text:
            return lit(self.rarity(field, value))
        return self.rarity(field, value) * self.saturation(
            field, term_frequency(field.column, str(value))
        )
