import pytest
from pyspark.sql.functions import split

from cohortspark.llm.line_dedup import line_chunks, remove_repeated_chunks
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df


def lines(seed: int, count: int) -> list[str]:
    return [generate_text(100_000 * seed + n, 4) for n in range(count)]


BLOCK = lines(1, 40)
CORPUS = [
    *EDGE_CASE_TEXTS,
    *(
        "\n".join([*lines(10 + offset, offset), *BLOCK, *lines(30 + offset, 3)])
        for offset in range(8)
    ),
    *["\n".join(lines(2, 9))] * 2,
    *(
        "\n".join([*lines(50 + n, 3), "Home | About", *lines(60 + n, 3)])
        for n in range(3)
    ),
    "again\n" * 300,
    "\n".join(lines(3, 20_000)),
    "one",
]


@pytest.fixture(scope="module")
def cleaned(spark):
    chunked_df = documents(spark, CORPUS).withColumn(
        "chunks", line_chunks(split("text", "\n"))
    )
    return by_id(remove_repeated_chunks(chunked_df))


def test_chunks_cover_all_lines_and_respect_size_bounds(cleaned):
    for row in (row for row in cleaned if row["n_lines"] > 1):
        covered = [
            line
            for chunk in row["chunks"]
            for line in range(chunk["first"], chunk["first"] + chunk["count"])
        ]
        assert covered == list(range(1, row["n_lines"] + 1))
        assert all(2 <= chunk["count"] <= 65 for chunk in row["chunks"])


def test_keeps_only_first_occurrence_of_duplicate_chunks(cleaned):
    seen = set()
    for row, text in zip(cleaned, CORPUS, strict=True):
        expected_lines = []
        input_lines = text.split("\n") if text else []
        for chunk in row["chunks"]:
            content = tuple(
                input_lines[chunk["first"] - 1 : chunk["first"] - 1 + chunk["count"]]
            )
            expected_lines += () if content in seen else content
            seen.add(content)
        assert row["text"] == ("\n".join(expected_lines) if row["chunks"] else text)
        assert (row["n_lines"], row["n_removed_lines"]) == (
            len(input_lines),
            len(input_lines) - len(expected_lines) if row["chunks"] else 0,
        )


def test_detects_duplicate_blocks_at_any_offset_and_keeps_isolated_lines(cleaned):
    first, *shifted, original, duplicate = (
        row["n_removed_lines"] for row in cleaned[len(EDGE_CASE_TEXTS) :][:10]
    )
    assert (first, original, duplicate) == (0, 0, 9) and all(
        30 <= removed <= 40 for removed in shifted
    )
    assert sum("Home | About" in (row["text"] or "") for row in cleaned) == 3


@pytest.mark.parametrize(
    "size, share", [(3, 0.1), (5, 0.41), (6, 0.62), (8, 0.89), (16, 1)]
)
def test_recall_increases_with_block_length(spark, size, share):
    blocks = [lines(n, size) for n in range(500) for _ in range(2)]
    texts = [
        "\n".join([*lines(1000 + n, 5), *block, *lines(2000 + n, 5)])
        for n, block in enumerate(blocks)
    ]
    has_removals = [
        row["n_removed_lines"] > 0
        for row in by_id(remove_repeated_chunks(documents(spark, texts)))
    ]
    assert not any(has_removals[::2]) and sum(
        has_removals[1::2]
    ) / 500 == pytest.approx(share, abs=0.06)


def test_handles_duplicate_rows_null_ids_and_empty_table(spark):
    rows = [(None, "a\nb"), (1, "a\nb"), (1, "a\nb"), (1, "c\nd")]
    docs = with_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, rows), "N_LINES", "chunk", "content"
    )
    assert sorted(row["text"] for row in by_id(remove_repeated_chunks(docs))) == [
        "",
        "a\nb",
        "a\nb",
        "c\nd",
    ]
    assert remove_repeated_chunks(documents(spark, [])).collect() == []
