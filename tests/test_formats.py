"""Test file parsers against the Python standard library. All inputs, including malformed ones, are synthetic."""

import csv
import io
import json
import random

import pytest

from cohortspark.functions.cells import HEADER_STRIP_TOKENS, NULL_MARKERS
from cohortspark.model import BOOLEAN, FLOAT, INTEGER, STRING, TIMESTAMP, Table
from cohortspark.plans.ingest import declarations
from cohortspark.sources import records
from cohortspark.sources.delimited import Csv, DelimitedWithHeader
from cohortspark.sources.json_formats import JsonArray, JsonLines, JsonSequence
from cohortspark.sources.raw_files import StoredFiles
from tests import brute_force
from tests.roughen import damaged
from tests.support import assert_same_rows, at, column, inline_files, collect_tuples

PAIR_TABLE = Table("pair", {"name": STRING, "n": INTEGER})
EDGE_CASE_VALUES = [
    None,
    True,
    0,
    -7,
    12.0,
    1.5e3,
    "",
    "x",
    "12",
    "-1.5",
    "1e3",
    " 1",
    [],
    ["a"],
    ["a", None],
    [1],
    {},
    {"id": 1},
]
EDGE_CASE_TIMESTAMPS = [
    "2023-02-28 23:59:59 UTC",
    "2023-02-29 00:00:00 UTC",
    "2023-2-28 1:00:00 UTC",
    "2023-02-28 10:00:00",
]


def parse(spark, file_format, *bodies, table=PAIR_TABLE):
    parsed_df = file_format.parse(inline_files(spark, *bodies), table)
    return [
        (*row[:-1],) if row[-1] is None else row[-1]
        for _, _, *row in collect_tuples(
            parsed_df, "_source_path", "_position", *table.columns, "_error"
        )
    ]


def assert_matches_reference_parser(spark, ingest_spec, bodies, reference_parser):
    files = [
        {"source_path": str(n), "target_table": ingest_spec.table.name, "body": body}
        for n, body in enumerate(bodies)
    ]
    expected = [
        {name: value for name, value in row.items() if name != "target_table"}
        for row in reference_parser(files)
    ]
    parsed_df = ingest_spec.file_format.parse(
        inline_files(spark, *bodies), ingest_spec.table
    ).filter("_error IS NULL")
    assert len(expected) > 50
    assert_same_rows(
        parsed_df.selectExpr("_source_path AS source_path", *ingest_spec.table.columns),
        expected,
    )


def random_edge_case_object(rng, names):
    return {
        name: rng.choice(EDGE_CASE_VALUES + EDGE_CASE_TIMESTAMPS + ["a}\n{b"])
        for name in rng.sample([*names, "other"], rng.randrange(3))
    }


def test_json_lines_match_reference_parser(spark):
    rng = random.Random(1)
    names = [*brute_force.SAMPLE_FIELDS, "SAMPLE", "EBV_Coverage"]
    lines = [
        damaged(json.dumps(random_edge_case_object(rng, names)), rng).replace("\n", "")
        for _ in range(3000)
    ]
    lines += [
        '{"Sample":"a"} x',
        '{"Sample":"a"}{"Sample":"b"}',
        '{"Sample":"a"},{}',
        '{"Sample":"a"}]',
        "{'Sample':'a'}",
    ]
    lines += [
        '{"EBV_Coverage":NaN}',
        '{"EBV_Coverage":01}',
        '[{"Sample":"a"}]',
        "null",
        '"{}"',
        ' {"Sample":"\\u00e9"} ',
    ]
    assert_matches_reference_parser(
        spark, declarations.SAMPLE_INFO, lines, brute_force.ingest_sample_json
    )


def test_json_sequences_match_reference_parser(spark):
    rng = random.Random(2)

    def generate_body():
        objects = [
            json.dumps(
                random_edge_case_object(rng, brute_force.LAB_FIELDS),
                indent=rng.choice([0, 2]),
            )
            for _ in range(3)
        ]
        return damaged(rng.choice(["\n", "\r\n", " \n\n "]).join(objects), rng)

    bodies = [generate_body() for _ in range(1500)] + [
        "{},\n{}",
        "{}{}",
        '{"a":[{}\n{}]}',
        '{"a":[{}\n{}]},{},{}',
        "{}\n[]",
        "{}\n1",
        "[{}]",
    ]
    assert_matches_reference_parser(
        spark, declarations.LAB_TABLES[0], bodies, brute_force.ingest_lab_json
    )


def test_nested_json_arrays_match_reference_parser(spark):
    rng = random.Random(3)

    def generate_case():
        samples = [
            random_edge_case_object(rng, brute_force.SPECIMEN_FIELDS),
            rng.choice(EDGE_CASE_VALUES),
        ]
        return {
            "samples": samples if rng.random() < 0.8 else rng.choice(EDGE_CASE_VALUES)
        }

    bodies = [
        damaged(json.dumps([generate_case(), generate_case()], indent=1), rng)
        for _ in range(1500)
    ]
    record = '{"samples":[{}]}'
    bodies += [
        record,
        f"[{record},null]",
        f'[{record},"{{}}"]',
        f"[{record},[]]",
        f"[{record}] x",
        f"[{record}],[1]",
        f"[[{record}]]",
        "[]",
        None,
    ]
    assert_matches_reference_parser(
        spark, declarations.BIOSPECIMEN, bodies, brute_force.ingest_biospecimen_json
    )


def test_csv_matches_reference_parser(spark):
    rng = random.Random(4)
    cells = [
        "",
        "1",
        "2",
        "-3",
        "007",
        " 1",
        "a,b",
        'say "hi"',
        "two\nlines",
        "crlf\r\n\r\n",
        "back\\",
        '"',
        "9" * 19,
    ]

    def generate_body():
        buffer = io.StringIO()
        for _ in range(8):
            quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            line_ending = rng.choice(["\n", "\r\n", "\n\n"])
            csv.writer(buffer, quoting=quoting, lineterminator=line_ending).writerow(
                rng.choices(cells, k=rng.choice([0, 11, 12, 12, 14]))
            )
        return (
            buffer.getvalue().rstrip("\r\n")
            if rng.random() < 0.5
            else buffer.getvalue()
        )

    assert_matches_reference_parser(
        spark,
        declarations.PEDIGREE,
        [generate_body() for _ in range(300)],
        brute_force.ingest_pedigree_csv,
    )


def test_csv_options(spark):
    dialect = Csv(
        delimiter="|", quote="'", skip_rows=2, null_marker="NA", ignore_unknown=False
    )
    body = "title\nname|n\n'a|''b'|1\nNA|NA\n|2\nc|3|4\nd\n'e'f|5\n"
    assert parse(spark, dialect, body) == [
        ("a|'b", 1),
        (None, None),
        ("", 2),
        records.UNKNOWN_VALUES,
        records.TOO_FEW_CELLS,
        records.STRAY_QUOTE,
    ]
    assert parse(spark, Csv(quoted_newlines=False), '"a\nb,1\nc,2') == [
        records.STRAY_QUOTE,
        ("b", 1),
        ("c", 2),
    ]


def test_csv_parses_million_character_field(spark):
    text = 'a,"\n' * 250_000
    assert parse(spark, Csv(), '"' + text.replace('"', '""') + '",1') == [(text, 1)]


def test_csv_casts_fields_and_reports_type_errors(spark):
    table = Table("typed", {"x": FLOAT, "ok": BOOLEAN, "at": TIMESTAMP})
    body = "-1.5,true,2023-04-09 18:50:31 UTC\nNaN,,\n1d,,\n,maybe,\n,,2023-02-30 00:00:00 UTC"
    assert parse(spark, Csv(), body, table=table) == [
        (-1.5, True, at(2023, 4, 9, 18, 50, 31)),
        "x is not double",
        "x is not double",
        "ok is not boolean",
        "at is not timestamp",
    ]


def test_delimited_columns_are_resolved_from_each_file_header(spark):
    text_format = DelimitedWithHeader(
        null_markers=NULL_MARKERS, header_noise=HEADER_STRIP_TOKENS, ignore_case=True
    )
    first_body = (
        "\r\nNa me\t# N\r\n a, null \t 47 \textra\r\n\r\n'--\tnull\r\nshort\nx\t4.5"
    )
    assert parse(
        spark,
        text_format,
        first_body,
        "n\tname\tn\n1\tb\t2\n3\tc",
        "other\nq",
        "",
        None,
        "name\tn",
    ) == [
        ("a, null", 47),
        (None, None),
        ("short", None),
        "n is not bigint",
        ("b", 2),
        ("c", None),
        (None, None),
    ]


def test_unknown_fields_are_ignored_or_rejected(spark):
    line = '{"name": "a", "number": 1}'
    assert parse(spark, JsonLines(), line) == [("a", None)]
    assert parse(spark, JsonLines(ignore_unknown=False), line) == [
        records.UNKNOWN_VALUES
    ]
    assert parse(
        spark, JsonLines(ignore_unknown=False, field_names={"n": "number"}), line
    ) == [("a", 1)]


@pytest.mark.parametrize(
    "file_format, good",
    [(JsonArray(), '[{"n":1},{"n":"2"}]'), (JsonSequence(), '{\n"n":1\n}\n{"n":"2"}')],
)
def test_truncated_file_yields_one_corrupt_record_and_blank_file_is_skipped(
    spark, file_format, good
):
    assert parse(spark, file_format, good, good[:-2], " \n") == [
        (None, 1),
        "n is not bigint",
        records.UNREADABLE_FILE,
    ]


@pytest.mark.parametrize(
    "file_format, header, line",
    [
        (JsonLines(), "", '{{"name": "row", "n": {}}}'),
        (DelimitedWithHeader(), "n\tname", "{}\trow"),
        (Csv(skip_rows=2, quoted_newlines=False), "title\nname,n", "row,{}"),
        (Csv(skip_rows=1), "name,n", '"row",{}'),
    ],
)
def test_stored_files_are_read_across_input_splits(
    spark, tmp_path, configure, file_format, header, line
):
    configure({"spark.sql.files.maxPartitionBytes": "4096"})
    (tmp_path / "sub dir").mkdir()
    (tmp_path / "sub dir/large.txt").write_bytes(
        "\r\n".join(["", header, *map(line.format, range(3000))]).encode()
    )
    (tmp_path / "small.txt").write_text(f"{header}\n{line.format(3000)}\n")
    (tmp_path / "empty.txt").touch()
    files = StoredFiles(spark, tmp_path)
    parsed_df = file_format.parse(files, PAIR_TABLE)
    assert collect_tuples(parsed_df, "n", "name", "_error") == [
        (n, "row", None) for n in range(3001)
    ]
    paths = column(files.paths(), "_source_path")
    assert len(paths) == 3 and set(column(parsed_df, "_source_path")) < set(paths)
