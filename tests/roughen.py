"""Copy a data repository, injecting synthetic nulls, duplicate rows, skewed keys and corrupt files."""

import random
from pathlib import Path

from cohortspark.plans.repository import SCHEMAS
from tests.support import read_rows, write_tables

NON_NULL_COLUMNS = {
    "lab_records": {"load_tag", "record_kind"},
    "source_objects": {"size_bytes", "source_path", "updated_at"},
    "file_catalog": {
        "checksums",
        "created_at",
        "file_id",
        "file_path",
        "load_tag",
        "size_bytes",
    },
    "file_loads": {
        "job_id",
        "line_id",
        "load_state",
        "load_tag",
        "source_path",
        "submitted_at",
        "target_path",
    },
    "snapshots": {"asset_name", "created_at", "snapshot_id", "snapshot_name"},
    "snapshot_roots": {"snapshot_id"},
    "sample_docs": {"root_id"},
    "index_events": {"event_kind", "event_seq", "published_at"},
}
NON_NULL_TABLES = {"policies", "policy_changes"}
UNIQUE_KEY_TABLES = {
    "source_objects",
    "file_catalog",
    "file_loads",
    "snapshots",
    "sample_docs",
}
SKEWED_COLUMNS = {
    "sample_info": ["family_id"],
    "pedigree": ["family_id", "paternal_id"],
    "lab_records": ["derived_from", "used_by"],
    "file_catalog": ["checksums", "size_bytes"],
    "file_loads": ["job_id", "load_tag", "source_path", "file_id"],
    "snapshots": ["created_at"],
    "snapshot_roots": ["root_value", "snapshot_id"],
    "sample_docs": ["family_id", "ebv_coverage"],
    "index_events": ["root_id"],
}


def write_dirty_dataset(data_dir: str, output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    return write_tables(
        output_dir,
        **{
            name: _make_dirty_rows(name, read_rows(data_dir, name), rng)
            for name in SCHEMAS
        },
    )


def _make_dirty_rows(table: str, rows: list[dict], rng: random.Random) -> list[dict]:
    if table == "index_events":
        # Redeliveries of an event must be identical, so deduplicate now and add duplicates after mutating the rows.
        rows = list({row["event_seq"]: row for row in rows}.values())
    for col_name in SKEWED_COLUMNS.get(table, []):
        hot_key = rng.choice([row[col_name] for row in rows if row[col_name]])
        for row in rng.sample(rows, len(rows) // 3):
            row[col_name] = hot_key
    for row in [] if table in NON_NULL_TABLES else rows:
        for col_name in [
            col_name
            for col_name in row
            if col_name not in NON_NULL_COLUMNS.get(table, ())
        ]:
            if rng.random() < 0.06:
                row[col_name] = None
            elif isinstance(row[col_name], list) and rng.random() < 0.2:
                row[col_name] = rng.choice(
                    [[], [None], row[col_name] * 2, [None, *row[col_name]]]
                )
    if table == "source_objects":
        files = [
            row for row in rows if row["body"] and row["target_table"] != "pedigree"
        ]
        rows += [
            {
                **row,
                "source_path": f"{row['source_path']}.{n}.json",
                "body": damaged(row["body"][:6000], rng),
            }
            for row in files
            for n in range(3)
        ]
    if table not in UNIQUE_KEY_TABLES:
        rows += rng.sample(rows, len(rows) // 10)
    rng.shuffle(rows)
    return rows


def damaged(text: str, rng: random.Random) -> str:
    """Randomly delete a character, insert a token, truncate the text or return it unchanged."""
    position = rng.randrange(len(text) + 1)
    token = rng.choice(
        [
            '"',
            "{",
            "}",
            "[",
            "]",
            ",",
            ":",
            "\n",
            "\r\n",
            "\t",
            " ",
            "0",
            ".5",
            "null",
            "'",
            "é",
        ]
    )
    return rng.choice(
        [
            text[:position] + text[position + 1 :],
            text[:position] + token + text[position:],
            text[:position],
            text,
        ]
    )
