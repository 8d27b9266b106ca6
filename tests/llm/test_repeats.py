"""Test word- and byte-level span deduplication against brute-force window enumeration."""

import re
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortspark.llm.kernels.run_length_index import build_index, matching_statistics
from cohortspark.llm.kernels.seed_extension import find_repeated_spans
from cohortspark.llm.kernels.texts import Texts
from cohortspark.llm.kernels.winnowing import winnow
from cohortspark.llm.substring_dedup import remove_repeated_words
from cohortspark.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import create_df

PASSAGE = generate_text(1, 120)
CORPUS = [
    *EDGE_CASE_TEXTS,
    *(
        f"{generate_text(n, n)} {PASSAGE} {generate_text(100 + n, 30)}"
        for n in range(2, 70)
    ),
    *[generate_text(200, 1500)] * 3,
    apply_random_edits(generate_text(200, 1500), 9, 0),
    generate_text(200, 1500).replace(" ", " \n", 700),
    *(
        " ".join([f"a{count}", *words_of(generate_text(201, 30))[:count], f"z{count}"])
        for count in (19, 20, 21)
    ),
    *(
        "x" + "ü".join(map(str, range(500, 580)))[: 318 + extra] + str(extra)
        for extra in range(4)
    ),
    "ha " * 3000,
    "ab" * 201,
    "q" * 400,
    f"{generate_text(202, 90)} {generate_text(203, 40_000)} {generate_text(202, 90)}",
    generate_text(204, 300),
]
SMALL_TEXTS = st.lists(
    st.text("ab \n\x00", max_size=40).map(str.encode), min_size=1, max_size=5
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)


def get_retained_words(texts: list[str | None], window: int) -> list[list[str]]:
    seen, retained_words = set(), []
    for words in map(words_of, texts):
        duplicate_positions = set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                duplicate_positions.update(range(start, start + window))
            seen.add(ngram)
        retained_words.append(
            [
                word
                for position, word in enumerate(words)
                if position not in duplicate_positions
            ]
        )
    return retained_words


def get_duplicate_byte_masks(texts: list[bytes], window: int) -> list[np.ndarray]:
    counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    masks = [np.zeros(len(text), bool) for text in texts]
    for text, mask in zip(texts, masks):
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                mask[start : start + window] = True
    return masks


def remove_byte_spans(text: str | None, spans: list[dict]) -> bytes:
    data = (text or "").encode()
    for span in reversed(spans):
        data = data[: span["start"]] + data[span["end"] :]
    return data


@pytest.mark.parametrize("shard_bytes", [1 << 20, 500], ids=["roomy", "crowded"])
def test_word_dedup_removes_later_occurrences(spark, shard_bytes):
    rows = by_id(
        remove_repeated_words(documents(spark, CORPUS), shard_bytes=shard_bytes)
    )
    for row, text, retained_words in zip(
        rows, CORPUS, get_retained_words(CORPUS, 20), strict=True
    ):
        assert words_of(row["text"]) == retained_words
        assert (row["n_words"], row["n_removed"]) == (
            len(words_of(text)),
            len(words_of(text)) - len(retained_words),
        )
        assert remove_byte_spans(text, row["spans"]).decode() == row["text"]


@pytest.mark.parametrize("shard_bytes", [1 << 20, 500], ids=["roomy", "crowded"])
def test_byte_dedup_removes_all_occurrences(spark, shard_bytes):
    rows = by_id(
        remove_repeated_bytes(documents(spark, CORPUS), shard_bytes=shard_bytes)
    )
    texts = [(text or "").encode() for text in CORPUS]
    for row, text, duplicate_mask in zip(
        rows, texts, get_duplicate_byte_masks(texts, 400), strict=True
    ):
        assert (
            row["kept_bytes"]
            == np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        )
        assert row["n_bytes"] == len(text)
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        )
        assert [
            boundary for span in row["spans"] for boundary in span.values()
        ] == boundaries.tolist()


@pytest.mark.parametrize("shard_bytes", [1 << 20, 500], ids=["roomy", "crowded"])
def test_reports_repeated_passages_by_word_count_regardless_of_byte_length(
    spark, shard_bytes
):
    short_words = [f"s{n}" for n in range(52)]
    corpus = [
        *CORPUS,
        " ".join(short_words[:51]),
        "\n".join(short_words),
        "x" + " ".join(short_words[:51]),
        " ".join(short_words[1:]) + "x",
    ]
    rows = by_id(
        remove_repeated_bytes(
            documents(spark, corpus), shard_bytes=shard_bytes, passage_words=51
        )
    )
    word_matches = [
        list(re.finditer(rb"\S+", (text or "").encode())) for text in corpus
    ]
    windows = [
        [words[n : n + 51] for n in range(len(words) - 50)] for words in word_matches
    ]
    counts = Counter(
        b" ".join(word[0] for word in window)
        for doc_windows in windows
        for window in doc_windows
    )
    for row, doc_windows in zip(rows, windows, strict=True):
        duplicate_mask = np.zeros(row["n_bytes"], bool)
        for window in (
            window
            for window in doc_windows
            if counts[b" ".join(word[0] for word in window)] > 1
        ):
            duplicate_mask[window[0].start() : window[-1].end()] = True
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        )
        assert [
            boundary for span in row["passages"] for boundary in span.values()
        ] == boundaries.tolist()
    assert [(len(row["passages"]), row["spans"]) for row in rows[-4:]] == [
        (1, []),
        (1, []),
        (0, []),
        (0, []),
    ]


def test_duplicate_rows_and_null_ids(spark):
    first_text = generate_text(1, 100)
    second_text = generate_text(2, 100)
    rows = [
        (None, first_text),
        (1, first_text),
        (2, second_text),
        (2, second_text),
        (3, generate_text(3, 100)),
        (3, generate_text(4, 100)),
    ]
    docs = with_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, rows), "SPANS", "n_words", "kept_bytes"
    )
    assert [row["n_removed"] for row in by_id(remove_repeated_words(docs))] == [
        0,
        0,
        0,
        0,
        0,
        100,
    ]
    assert [len(row["spans"]) for row in by_id(remove_repeated_bytes(docs))] == [
        1,
        1,
        1,
        0,
        0,
        1,
    ]


@pytest.mark.parametrize(
    "remove",
    [
        remove_repeated_words,
        remove_repeated_bytes,
        partial(remove_repeated_bytes, passage_words=51),
    ],
)
def test_empty_table(spark, remove):
    assert remove(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        remove(documents(spark, []), 0)


@HYPOTHESIS_SETTINGS
@given(SMALL_TEXTS)
def test_matching_statistics_return_longest_repeated_prefix_lengths(texts):
    packed = Texts.of(pa.array(texts))
    suffixes = [text[start:] for text in texts for start in range(len(text))]
    prefix_counts = Counter(
        suffix[:length] for suffix in suffixes for length in range(1, len(suffix) + 1)
    )
    expected = [
        sum(prefix_counts[suffix[:length]] > 1 for length in range(1, len(suffix) + 1))
        for suffix in suffixes
    ]
    assert (
        matching_statistics(build_index(packed), packed, np.arange(len(texts))).tolist()
        == expected
    )


def test_near_duplicates_add_little_to_index_size():
    near_duplicates = [
        apply_random_edits(generate_text(1, 1000), 1, seed) for seed in range(20)
    ]
    single_size, combined_size = (
        len(build_index(Texts.of(pa.array(texts))).symbols)
        for texts in (near_duplicates[:1], near_duplicates)
    )
    assert combined_size < 1.2 * single_size


@HYPOTHESIS_SETTINGS
@given(SMALL_TEXTS, st.integers(1, 4), st.integers(0, 3))
def test_seed_extension_finds_all_later_occurrences(
    texts, seed_length, extension_length
):
    packed = Texts.of(pa.array(texts))
    deduped_texts = (
        packed.without(
            *find_repeated_spans(packed, seed_length + extension_length, seed_length)
        )
        .arrow()
        .to_pylist()
    )
    assert [words_of(text.decode()) for text in deduped_texts] == get_retained_words(
        list(map(bytes.decode, texts)), seed_length + extension_length
    )


@HYPOTHESIS_SETTINGS
@given(SMALL_TEXTS, st.integers(1, 4), st.integers(0, 4))
def test_winnow_covers_each_window_once_and_equal_windows_share_anchor(
    texts, seed_length, extension_length
):
    window = seed_length + extension_length
    anchors = {}
    positions = []
    anchor_counts = Counter()
    for row, _, anchor, start, end, count in zip(
        *winnow(Texts.of(pa.array(texts)), False, window, seed_length, block=7)
    ):
        anchor_counts[anchor] += count
        for offset in range(start, end - window + 1):
            assert (
                anchors.setdefault(texts[row][offset : offset + window], anchor)
                == anchor
            )
            positions.append((row, offset))
    assert positions == [
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(len(text) - window + 1)
    ]
    window_counts = Counter(
        texts[row][offset : offset + window] for row, offset in positions
    )
    assert all(
        anchor_counts[anchors[content]] > 1
        for content, count in window_counts.items()
        if count > 1
    )
