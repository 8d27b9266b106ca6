import math
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from cohortspark.llm.kernels import piece_lattice
from cohortspark.llm.kernels.piece_lattice import PieceTrie, sample_pieces
from cohortspark.llm.kernels.texts import Texts
from cohortspark.llm.sentence_pieces import DEFAULT_MODEL, Vocabulary, decode, encode
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df

TEXTS = [
    *EDGE_CASE_TEXTS,
    " ",
    "  two  spaces ",
    "<s> <0x41> ﬁ½Ａ",
    "梦中的世界" * 400,
    "a" * 50_000,
    "é" * 999,
    generate_text(1, 30_000),
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary()


def test_encode_decode_round_trip(spark, vocabulary):
    docs = with_conflicting_columns(documents(spark, TEXTS), "PIECE_IDS", "lossless")
    rows = by_id(
        encode(docs, vocabulary).withColumn("decoded", decode("piece_ids", vocabulary))
    )
    assert [row["decoded"] for row in rows] == TEXTS and all(
        row["lossless"] for row in rows
    )
    assert [(row["piece_ids"], row["n_pieces"]) for row in rows[:2]] == [
        (None, None),
        ([], 0),
    ]
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    assert [reference_tokenizer.decode(row["piece_ids"]) for row in rows[2:]] == TEXTS[
        2:
    ]


def test_sampling_depends_on_key_and_seed_but_not_batching(
    spark, vocabulary, configure
):
    rows = [
        (key, "the international understanding of tokenization " * 5)
        for key in (1, 1, 2, 3, None, None)
    ]
    docs = with_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, rows))

    def collect_piece_ids(docs, **options) -> list[tuple]:
        return [
            tuple(row["piece_ids"])
            for row in by_id(encode(docs, vocabulary, **options))
        ]

    single_batch_ids = collect_piece_ids(docs.coalesce(1))
    assert len(set(single_batch_ids)) == 4 and not set(single_batch_ids) & set(
        collect_piece_ids(docs, seed=1)
    )
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    assert collect_piece_ids(docs.repartition(3)) == single_batch_ids


@pytest.mark.parametrize("alpha", [0.1, 0.5])
def test_sampled_segmentations_match_exact_distribution(vocabulary, alpha):
    text = " thére, in".encode()
    sample_count = 100_000
    weights = vocabulary.weights(alpha)
    piece_to_id = {
        piece: n
        for n, piece in enumerate(vocabulary.surfaces.to_pylist())
        if n not in vocabulary.fallbacks
    }

    def enumerate_segmentations(suffix: bytes) -> Iterator[tuple[int, ...]]:
        if not suffix:
            yield ()
        for end in (
            end for end in range(1, len(suffix) + 1) if suffix[:end] in piece_to_id
        ):
            yield from (
                (piece_to_id[suffix[:end]], *tail)
                for tail in enumerate_segmentations(suffix[end:])
            )

    path_weights = {
        path: math.exp(weights[list(path)].sum())
        for path in enumerate_segmentations(text)
    }
    total_weight = sum(path_weights.values())
    ids, offsets = sample_pieces(
        Texts.of(pa.array([text] * sample_count)),
        np.arange(sample_count),
        vocabulary.trie,
        weights,
    )
    observed_counts = Counter(
        tuple(path.tolist()) for path in np.split(ids, offsets[1:-1])
    )
    assert observed_counts.keys() <= path_weights.keys() and len(observed_counts) > 10
    for path, weight in path_weights.items():
        assert (
            abs(observed_counts[path] - sample_count * weight / total_weight)
            <= 5 * math.sqrt(sample_count * weight / total_weight) + 2
        )


def test_boundary_frequencies_in_long_byte_run_match_exact_probabilities(monkeypatch):
    monkeypatch.setattr(piece_lattice, "_BLOCK_BYTES", 256)
    trie = PieceTrie({b"a": 256, b"aa": 257, b"aaa": 258}, list(range(256)))
    piece_probs = [0.5, 0.3, 0.2]
    text_length = 700
    sample_count = 600
    weights = np.log([1e-30] * 256 + piece_probs)
    forward_probs = [1.0]
    while len(forward_probs) <= text_length:
        forward_probs.append(
            sum(
                piece_prob * prefix_prob
                for piece_prob, prefix_prob in zip(piece_probs, reversed(forward_probs))
            )
        )
    expected = np.array(forward_probs) * forward_probs[::-1] / forward_probs[-1]

    texts = Texts.of(pa.array(["a" * text_length] * sample_count))
    ids, _ = sample_pieces(texts, np.arange(sample_count), trie, weights)
    boundary_frequencies = (
        np.bincount(np.cumsum(ids - 255) % text_length) / sample_count
    )
    assert np.abs(boundary_frequencies - expected[:-1]).max() < 5 * math.sqrt(
        0.25 / sample_count
    )
    monkeypatch.setattr(piece_lattice, "LONG_UNIT_BYTES", text_length)
    assert (
        sample_pieces(texts, np.arange(sample_count), trie, weights)[0].tolist()
        == ids.tolist()
    )


def test_handles_special_and_invalid_ids_and_empty_input(spark, vocabulary):
    fallback_id = vocabulary.fallbacks[ord("A")]
    ids_df = create_df(
        spark, "ids array<int>", [([1, fallback_id, None, -5, 10**6, 2],)]
    )
    assert ids_df.select(decode("ids", vocabulary)).first()[0] == "A"
    assert encode(documents(spark, []), vocabulary).collect() == []
    assert encode(documents(spark, [None]), vocabulary).first()["lossless"]
