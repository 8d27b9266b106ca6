"""Test the queries and the pipeline on the generated corpus."""

import hashlib
import re
import struct
import zlib
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from cohortspark.jobs import equivalent_sql
from cohortspark.llm import queries
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    generate_text,
    to_signed_int64,
    spark_hash,
    with_conflicting_columns,
    words_of,
)
from tests.llm.test_jaccard_join import find_similar_rows
from tests.llm.test_repeats import get_duplicate_byte_masks
from tests.support import (
    assert_matches_sql,
    collect_dicts,
    create_df,
    read_rows,
    collect_tuples,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def small(data_root):
    return str(data_root / "sf0.001")


@pytest.mark.parametrize(
    "query",
    [
        queries.join_similar_documents,
        queries.dedup_word_sequences,
        queries.dedup_embeddings,
        queries.search_embeddings,
        queries.mine_negatives,
    ],
)
def test_query_matches_equivalent_sql(spark, data_root, query):
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(query(spark, data_dir), equivalent_sql(query), data_dir)


def test_byte_dedup_matches_reference_counts_and_digests(spark, small):
    docs = read_rows(small, "documents")
    texts = [row["text"].encode() for row in docs]
    actual = {
        row["doc_id"]: tuple(row.values())[1:5]
        for row in collect_dicts(queries.dedup_byte_strings(spark, small))
    }
    for row, text, duplicate_mask in zip(
        docs, texts, get_duplicate_byte_masks(texts, 400)
    ):
        retained_digest = hashlib.sha256(
            np.frombuffer(text, np.uint8)[~duplicate_mask]
        ).hexdigest()
        span_count = np.diff(duplicate_mask, prepend=False, append=False).sum() // 2
        assert actual[row["doc_id"]] == (
            len(text),
            duplicate_mask.sum(),
            span_count,
            retained_digest,
        )


def test_quality_accuracy_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels = {row["doc_id"]: row["quality"] for row in read_rows(data_dir, "labels")}
    held_out = collect_dicts(
        queries.classify_quality(spark, data_dir).filter("held_out")
    )
    rows = [row for row in held_out if row["doc_id"] in labels]
    assert (
        len(rows) > 50
        and np.mean([row["predicted"] == labels[row["doc_id"]] for row in rows]) >= 0.97
    )


def test_held_out_labels_do_not_affect_scores(spark, small, tmp_path):
    def flip_held_out_label(label: dict) -> tuple[int, int]:
        return label["doc_id"], label["quality"] ^ (
            zlib.crc32(str(label["doc_id"]).encode()) % 5 == 0
        )

    (tmp_path / "documents.parquet").symlink_to(f"{small}/documents.parquet")
    labels = create_df(
        spark,
        "doc_id long, quality int",
        map(flip_held_out_label, read_rows(small, "labels")),
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert collect_tuples(
        queries.classify_quality(spark, str(tmp_path))
    ) == collect_tuples(queries.classify_quality(spark, small))


def test_source_mix_matches_sort_and_running_sum_reference(spark, small):
    def sampling_key(row: dict) -> int:
        content_hash = spark_hash(
            row["text"].encode(), bytes(4), row["source"].encode()
        )
        return spark_hash(
            struct.pack("<q", row["doc_id"]), struct.pack("<q", content_hash), bytes(4)
        )

    actual = {
        row["doc_id"]: row for row in collect_dicts(queries.mix_sources(spark, small))
    }
    remaining_budgets = {}
    for row in sorted(read_rows(small, "documents"), key=sampling_key):
        allocation = actual[row["doc_id"]]
        word_count = len(words_of(row["text"]))
        epochs, remainder = divmod(
            int(allocation["target"] + 0.5), allocation["source_size"]
        )
        partial_epoch_words = min(
            word_count, remaining_budgets.setdefault(row["source"], remainder)
        )
        remaining_budgets[row["source"]] -= partial_epoch_words
        assert allocation["taken"] == epochs * word_count + partial_epoch_words


def test_line_dedup_matches_reference_chunker(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    seen = set()
    expected = []
    for row in sorted(read_rows(data_dir, "documents"), key=lambda row: row["doc_id"]):
        lines, retained_lines = row["text"].split("\n"), []
        hashes = [spark_hash(line.encode()) % 2**64 for line in lines]
        rolling_hashes = [
            to_signed_int64(current ^ (previous << 1 | previous >> 63))
            for previous, current in pairwise([0, *hashes])
        ]
        boundaries = [
            n
            for n in range(2, len(lines) - 1)
            if rolling_hashes[n - 1] < min(rolling_hashes[n - 2], rolling_hashes[n])
        ]
        for start, end in pairwise([0, *boundaries, len(lines)]):
            chunk = tuple(lines[start:end])
            retained_lines += chunk if len(chunk) < 2 or chunk not in seen else ()
            seen.add(chunk)
        expected.append(
            (row["doc_id"], len(lines) - len(retained_lines), "\n".join(retained_lines))
        )
    assert (
        collect_tuples(
            queries.dedup_line_chunks(spark, data_dir),
            "doc_id",
            "n_removed_lines",
            "text",
        )
        == expected
    )
    assert any(removed_count for _, removed_count, _ in expected)


def test_pseudonymization_masks_emails_ips_and_phone_numbers(spark, small):
    with pytest.warns(UserWarning, match="example key"):
        rows = collect_dicts(
            queries.pseudonymize_documents(spark, small, queries.EXAMPLE_KEY)
        )
    masked_texts = {row["doc_id"]: row["text"] for row in rows}
    pii_pattern = re.compile(r"[\w.]+@[\w.]+|\+1 \(\d+\) [\d-]+|\d+(?:\.\d+){3}")
    pii_values = [
        (row["doc_id"], value)
        for row in read_rows(small, "documents")
        for value in pii_pattern.findall(row["text"])
    ]
    assert pii_values and not any(
        value in masked_texts[doc_id] for doc_id, value in pii_values
    )


def test_each_pipeline_stage_transforms_its_input(spark, small, tmp_path):
    edge_case_rows = [
        (9000 + n, text, None, None, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, generate_text(1, 30_000)])
    ]
    source_df = spark.read.parquet(f"{small}/documents.parquet")
    docs = source_df.union(source_df.limit(5)).union(
        create_df(
            spark, DOCUMENT_SCHEMA, [*edge_case_rows, (None, "No id.", "en", "src0", 6)]
        )
    )
    docs = with_conflicting_columns(docs, "score", "n_lines", "taken", "document")
    outputs = [collect_dicts(docs)]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == list(outputs[0][0]) and all(
            row["score"] == row[CONFLICTING_COLUMNS[0]] for row in outputs[-1]
        )
        stage(spark, docs, small).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        outputs.append(collect_dicts(docs))

    raw, filtered, line_deduped, doc_deduped, mixed, encoded = outputs
    word_counts = [
        sum(len(words_of(row["text"])) for row in rows)
        for rows in (filtered, line_deduped, doc_deduped, mixed)
    ]
    assert (
        0.75 * len(raw) < len(filtered) < len(raw) and word_counts[1] < word_counts[0]
    )
    input_lengths = {(row["doc_id"], row["text"]): row["n_chars"] for row in raw}
    assert all(
        row["n_chars"]
        == input_lengths.get((row["doc_id"], row["text"]), len(row["text"]))
        for row in mixed
    )
    assert len(doc_deduped) < len(line_deduped) and not any(
        find_similar_rows([row["text"] for row in doc_deduped])
    )
    assert word_counts[3] == pytest.approx(1.5 * word_counts[2], abs=11)
    assert len(encoded) == len(mixed) and all(row["lossless"] for row in encoded)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[1:])
def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, small, name, stage):
    edge_case_rows = [
        (n, text, None, None, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, generate_text(1, 30_000)])
    ]
    docs = with_conflicting_columns(
        create_df(
            spark,
            DOCUMENT_SCHEMA,
            [*edge_case_rows, *edge_case_rows, (None, "No id.", "en", "src0", 6)],
        ),
        "epoch",
        "epochs",
    )
    result_df = stage(spark, docs, small)
    rows = collect_dicts(result_df)
    assert {None, len(EDGE_CASE_TEXTS)} <= {row["doc_id"] for row in rows}
    if name == "sentencepiece":
        assert len(rows) == 2 * len(edge_case_rows) + 1 and all(
            row["lossless"] for row in rows
        )
        assert (
            len(
                {
                    tuple(row["piece_ids"])
                    for row in rows
                    if row["doc_id"] == len(EDGE_CASE_TEXTS)
                }
            )
            == 2
        )
    else:
        assert result_df.dtypes == docs.dtypes and all(
            row["epoch"] == "mine" for row in rows
        )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    create_df(spark, DOCUMENT_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    create_df(spark, "doc_id long, quality int", []).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert {
        file.parent.name
        for file in set(checkpoint_dir.rglob("*.parquet")) - existing_files
    } == {"source_mixing"}


def test_readme_examples_run(spark, small, tmp_path):
    readme = (Path(corpus_pipeline.__file__).parent / "README.md").read_text(
        encoding="utf-8"
    )
    docs = queries.read_table(spark, small, "documents").replace(
        {"src0": "books", "src1": "web"}, subset="source"
    )
    namespace = {
        "docs": docs,
        "labels": queries.read_table(spark, small, "labels"),
        "key": b"made up for the test",
    }
    namespace |= {
        table: queries.read_table(spark, small, table)
        for table in ("pages", "embeddings")
    }
    namespace |= {
        "spark": spark,
        "archive_dir": str(tmp_path / "archives"),
        "model_dir": str(tmp_path / "model"),
    }
    for example in re.findall(
        r"```python\n(from cohortspark.llm.*?)```", readme, re.DOTALL
    ):
        exec(example, namespace)
    assert (
        namespace["records"].count() == namespace["pages"].count()
        and not namespace["triples"].isEmpty()
    )
    assert set(collect_tuples(namespace["tokens"], "source", "lossless")) == {
        ("books", True),
        ("web", True),
    }
