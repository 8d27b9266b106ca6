"""Replace PII with format-preserving pseudonyms, using only DataFrame operations."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    isnotnull,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from cohortspark.functions.arrays import coalesce_to_empty_array, evaluate_once
from cohortspark.llm.pii_formats import FORMATS, PiiFormat
from cohortspark.llm.support.feistel import derange
from cohortspark.llm.support.rows import expand_struct

# Every PII format contains at least one of these characters, while most texts contain none.
_PII_PREFILTER_PATTERN = "[0-9@]"


def pseudonymize(
    docs: DataFrame,
    key: bytes,
    formats: Sequence[PiiFormat] = FORMATS,
    text_column: str = "text",
) -> DataFrame:
    """Pseudonymize valid card numbers, IBANs, phone numbers, SSNs, IP addresses, dates and email addresses.

    A pseudonym is a different valid value in the same format, generated by a Feistel network keyed with ``key``.
    The mapping is one-to-one and deterministic across rows and runs, and needs no lookup table or
    shuffle. Values that fail validation, such as those with an incorrect check digit, are left unchanged.

    The text column is overwritten, and ``pii`` lists the ``kind`` and ``pseudonym`` of each value in order. Null text
    stays null and gets an empty list.
    Texts are never truncated, other columns pass through, and empty input produces empty output.

    The key is embedded in the query plan, so treat Spark logs as being as sensitive as the key itself.
    """
    return expand_struct(
        docs, _permute_text(text_column, key, formats, inverse=False), text=text_column
    )


def restore(
    docs: DataFrame,
    key: bytes,
    formats: Sequence[PiiFormat] = FORMATS,
    text_column: str = "text",
) -> DataFrame:
    """Reverse :func:`pseudonymize` using the same key. Single-digit months and days are restored zero-padded.

    A card number adjacent to other four-digit groups may be missed if its pseudonym forms a valid card number with them.
    """
    return docs.withColumn(
        text_column, _permute_text(text_column, key, formats, inverse=True)["text"]
    )


def _permute_text(
    text_column: str, key: bytes, formats: Sequence[PiiFormat], inverse: bool
) -> Column:
    if not key or not formats:
        raise ValueError("pseudonyms need a key and at least one format")
    text = col(text_column).cast("string")
    pattern = "|".join(f"(?:{fmt.pattern})" for fmt in formats)

    def permute_value(value: Column) -> Column:
        def permute_with_format(format_index: Column) -> Column:
            def dispatch_by_format(build_expr: Callable[[PiiFormat], Column]) -> Column:
                return coalesce(
                    *(
                        when(format_index == i, build_expr(fmt))
                        for i, fmt in enumerate(formats)
                    )
                )

            def build_pseudonym(encoded: Column) -> Column:
                digits = derange(
                    encoded["digits"], encoded["radices"], format_name, key, inverse
                )
                formatted = evaluate_once(
                    digits,
                    lambda new_digits: dispatch_by_format(
                        lambda fmt: fmt.write(value, new_digits)
                    ),
                )
                return when(isnotnull(encoded), formatted)

            format_name = get(lit([fmt.name for fmt in formats]), format_index)
            pseudonym = evaluate_once(
                dispatch_by_format(lambda fmt: fmt.read(value)), build_pseudonym
            )
            return struct(
                format_name.alias("kind"),
                pseudonym.alias("pseudonym"),
                value.alias("value"),
            )

        format_indices = (
            when(value.rlike(f"^(?:{fmt.pattern})$"), i)
            for i, fmt in enumerate(formats)
        )
        return evaluate_once(coalesce(*format_indices), permute_with_format)

    def build_result(replacements: Column) -> Column:
        def append_parts(segment: Column, parts: Column) -> Column:
            return concat_ws(
                "",
                segment,
                transform(
                    parts, lambda part: coalesce(part["pseudonym"], part["value"])
                ),
            )

        valid_matches = F.filter(
            flatten(coalesce_to_empty_array(replacements)),
            lambda match: isnotnull(match["pseudonym"]),
        )
        new_text = array_join(
            zip_with(split(text, pattern), replacements, append_parts), ""
        )
        pii_entries = transform(valid_matches, lambda match: match.dropFields("value"))
        return struct(
            when(size(valid_matches) > 0, new_text).otherwise(text).alias("text"),
            pii_entries.alias("pii"),
        )

    def permute_parts(match: Column) -> Column:
        candidate_splits = (fmt.divide(match) for fmt in formats if fmt.divide)
        return transform(coalesce(*candidate_splits, array(match)), permute_value)

    matches = when(
        text.rlike(_PII_PREFILTER_PATTERN), regexp_extract_all(text, lit(pattern), 0)
    )
    return evaluate_once(transform(matches, permute_parts), build_result)
