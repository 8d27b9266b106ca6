"""Pure Python reference implementations of jobs that SQL cannot express. Each takes the rows of its input tables."""

import base64
import csv
import hashlib
import io
import json
import re
from collections import defaultdict
from datetime import UTC, datetime

from cohortspark.plans.ingest import declarations

SAMPLE_FIELDS = {
    "sample": str,
    "family_id": str,
    "population": str,
    "population_description": str,
    "gender": str,
    "phase1_lc_centers": str,
    "total_lc_sequence": float,
    "ebv_coverage": float,
    "lc_passed_qc": bool,
}
SPECIMEN_FIELDS = {
    **dict.fromkeys(
        [
            "sample_id",
            "sample_submitter_id",
            "sample_type",
            "sample_type_id",
            "tissue_type",
        ],
        str,
    ),
    "is_ffpe": bool,
    "initial_weight": float,
    "days_to_collection": int,
}
LAB_FIELDS = {
    **dict.fromkeys(["id", "sex", "sample_type", "derived_from", "generated_by"], str),
    **dict.fromkeys(["aliases", "donated", "donated_by", "used_by"], list),
    "created_at": datetime,
    "age_lower_bound": float,
}


def _reject_json_constant(constant):
    raise ValueError(constant)


DECODER = json.JSONDecoder(parse_constant=_reject_json_constant)


def try_parse_json(text):
    try:
        return DECODER.decode(text)
    except ValueError:
        return None


def typed(fields, schema):
    """Return the fields declared in the schema, or None if the input is not a dict or has a type mismatch."""
    if not isinstance(fields, dict):
        return None
    row = {}
    for name, dtype in schema.items():
        value = fields.get(name)
        if dtype is float and type(value) is int:
            value = float(value)
        if dtype is datetime and isinstance(value, str) and len(value) == 23:
            try:
                value = datetime.strptime(
                    value.replace(" ", "_"), "%Y-%m-%d_%H:%M:%S_UTC"
                ).replace(tzinfo=UTC)
            except ValueError:
                return None
        if value is not None and (
            type(value) is not dtype
            or dtype is list
            and not all(type(v) is str for v in value)
        ):
            return None
        row[name] = value
    return row


def get_nonblank_lines(file):
    return [line for line in re.split(r"\r?\n", file["body"] or "") if line.strip()]


def filter_files_by_table(source_objects, *tables):
    return [file for file in source_objects if file["target_table"] in tables]


def sort_by_arrival(files):
    return sorted(files, key=lambda file: (file["updated_at"], file["source_path"]))


def get_md5(file):
    return next(
        (
            entry["checksum"]
            for entry in file["checksums"]
            if entry and entry["checksum_type"] == "md5"
        ),
        None,
    )


def parse_with_lowercase_keys(line):
    fields = try_parse_json(line)
    return (
        {name.lower(): value for name, value in fields.items()}
        if isinstance(fields, dict)
        else None
    )


def parse_sample_line(line, ignore_unknown=True):
    fields = parse_with_lowercase_keys(line)
    if fields is None or not (ignore_unknown or set(fields) <= set(SAMPLE_FIELDS)):
        return None
    for name, value in fields.items():
        if (
            SAMPLE_FIELDS.get(name) is float
            and isinstance(value, str)
            and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value)
        ):
            fields[name] = float(value)
    row = typed(fields, SAMPLE_FIELDS)
    return row and {"sample_id": row.pop("sample"), **row}


def ingest_sample_json(source_objects):
    for file in filter_files_by_table(source_objects, "sample_info"):
        rows = [parse_sample_line(line) for line in get_nonblank_lines(file)]
        if None not in rows:
            yield from ({"source_path": file["source_path"], **row} for row in rows)


def table_load_report(source_objects):
    for file in filter_files_by_table(source_objects, "sample_info"):
        for ignore_unknown in (True, False):
            rows = [
                parse_sample_line(line, ignore_unknown)
                for line in get_nonblank_lines(file)
            ]
            bad_count = rows.count(None)
            counts = {
                "row_count": len(rows) - bad_count,
                "bad_row_count": bad_count,
                "accepted": not bad_count,
            }
            yield {
                "source_path": file["source_path"],
                "ignore_unknown": ignore_unknown,
                **counts,
            }


def upsert_sample_json(source_objects, sample_info):
    columns = declarations.SAMPLE_INFO.table.columns
    table = [
        {"source_path": None, **{name: row[name] for name in columns}}
        for row in sample_info
    ]
    for file in sort_by_arrival(filter_files_by_table(source_objects, "sample_info")):
        rows = [parse_sample_line(line) for line in get_nonblank_lines(file)]
        keys = {row["sample_id"] for row in rows if row} - {None}
        if len(keys) == len(rows):
            table = [row for row in table if row["sample_id"] not in keys]
            table += [{"source_path": file["source_path"], **row} for row in rows]
    return table


def are_integers(*cells):
    return all(re.fullmatch("-?[0-9]{1,18}", cell or "0") for cell in cells)


def parse_pedigree_records(file):
    """Yield each CSV record as a dict, or None if it is malformed."""
    for cells in [
        cells
        for cells in csv.reader(io.StringIO(file["body"] or "", newline=""))
        if cells
    ][1:]:
        row = {
            name: cell or None
            for name, cell in zip(declarations.PEDIGREE.table.columns, cells)
        }
        is_valid = len(row) == 12 and are_integers(row["gender"], row["phenotype"])
        yield (
            row
            | {name: row[name] and int(row[name]) for name in ("gender", "phenotype")}
            if is_valid
            else None
        )


def ingest_pedigree_csv(source_objects):
    for file in filter_files_by_table(source_objects, "pedigree"):
        yield from (
            {"source_path": file["source_path"], **row}
            for row in parse_pedigree_records(file)
            if row
        )


def tab_separated(file):
    return [
        line.split("\t") for line in re.split(r"\r?\n", file["body"] or "") if line
    ] or [[]]


def ingest_biospecimen_json(source_objects):
    for file in filter_files_by_table(source_objects, "biospecimen"):
        cases = try_parse_json(file["body"] or "")
        if isinstance(cases, list) and all(isinstance(case, dict) for case in cases):
            samples = [
                sample
                for case in cases
                if isinstance(case.get("samples"), list)
                for sample in case["samples"]
            ]
            rows = (typed(sample, SPECIMEN_FIELDS) for sample in samples)
            yield from (
                {"source_path": file["source_path"], **row} for row in rows if row
            )


def parse_json_sequence(body):
    """Parse newline-separated JSON objects. Return an empty list if the text contains anything else."""
    objects, remaining = [], body.strip(" \t\r\n")
    while remaining:
        try:
            value, end = DECODER.raw_decode(remaining)
        except ValueError:
            return []
        separator = re.match(r"[ \t\r\n]*", remaining[end:])[0]
        remaining = remaining[end + len(separator) :]
        if not isinstance(value, dict) or (remaining and "\n" not in separator):
            return []
        objects.append(value)
    return objects


def ingest_lab_json(source_objects):
    for file in filter_files_by_table(
        source_objects, "donors", "biosamples", "libraries"
    ):
        metadata = {
            "source_path": file["source_path"],
            "target_table": file["target_table"],
        }
        rows = (
            typed(fields, LAB_FIELDS)
            for fields in parse_json_sequence(file["body"] or "")
        )
        yield from ({**metadata, **row} for row in rows if row)


def ingest_undeclared_tsv(source_objects):
    value_re = r"-?[0-9]{1,18}(\.[0-9]+)?|[0-9]{4}-[0-9]{2}-[0-9]{2}.*|[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}|'--|null"

    def has_header(file):
        names, *lines = ([cell.strip(" ") for cell in line] for line in file)
        name_in_data = any(
            name == cell != ""
            for line in lines
            if line != names
            for name, cell in zip(names, line)
        )
        return (
            any(names)
            and not name_in_data
            and not any(re.fullmatch(value_re, name) for name in names)
        )

    header_positions, records = [], []
    for header, *lines in filter(
        has_header, map(tab_separated, filter_files_by_table(source_objects, "case"))
    ):
        header_positions += [
            (position, name) for position, name in enumerate(header) if name.strip(" ")
        ]
        records += [dict(zip(header, cells + [None] * len(header))) for cells in lines]
    rows, columns = [{} for _ in records], {}
    for _, header in sorted(header_positions):
        name = header.replace("# ", "").replace(" ", "")
        columns.setdefault(name.lower(), (name, []))[1].append(header)
    for name, headers in columns.values():
        cells = [
            next((record[h] for h in headers if record.get(h) is not None), "").strip(
                " "
            )
            for record in records
        ]
        values = [cell for cell in cells if cell not in ("", "'--", "null")]
        is_numeric = all(
            re.fullmatch(r"-?(0|[1-9][0-9]{0,17})(\.[0-9]+)?", value)
            for value in values
        )
        dtype = str if not is_numeric else float if "." in "".join(values) else int
        for row, cell in zip(rows, cells):
            row[name] = None if cell in ("", "'--", "null") else dtype(cell)
    return rows


def stream_table_ingest(source_objects):
    table = {}
    for file in sort_by_arrival(filter_files_by_table(source_objects, "sample_info")):
        for line in get_nonblank_lines(file):
            strings = {
                name: value
                for name, value in (parse_with_lowercase_keys(line) or {}).items()
                if isinstance(value, str)
            }
            if (sample_id := strings.get("sample")) is not None:
                table[sample_id] = {
                    "sample_id": sample_id,
                    "family_id": strings.get("family_id"),
                    "population": strings.get("population"),
                    "source_path": file["source_path"],
                    "line_count": table.get(sample_id, {}).get("line_count", 0) + 1,
                }
    return table.values()


def directory_checksums(file_catalog):
    tree, rows = {}, []
    for file in file_catalog:
        md5 = get_md5(file)
        if md5 is not None:
            *folders, name = file["file_path"].split("/")[1:]
            directory = tree
            for folder in folders:
                directory = directory.setdefault(folder, {})
            directory[name] = md5

    def compute_checksum(path, entry):
        if isinstance(entry, str):
            return entry
        child_checksums = sorted(
            compute_checksum(f"{path}/{name}", child) for name, child in entry.items()
        )
        md5 = hashlib.md5("".join(child_checksums).encode()).hexdigest()
        rows.append(
            {
                "dir_path": path or "/",
                "child_count": len(child_checksums),
                "dir_md5": md5,
            }
        )
        return md5

    if tree:
        compute_checksum("", tree)
    return rows


def load_and_link_files(source_objects, file_catalog, file_loads):
    files = {file["file_path"]: file for file in file_catalog}
    line_id = 0
    for source in sorted(source_objects, key=lambda source: source["source_path"]):
        folder, _, name = source["source_path"].partition("/bam/")
        if (
            folder == "gs://intake.example"
            and "." in name
            and (path := f"/bam_files/{name}") not in files
        ):
            line_id += 1
            line = {"job_id": "intake", "line_id": line_id, "target_path": path}
            digest = hashlib.sha256(
                json.dumps(line, separators=(",", ":"), ensure_ascii=False).encode()
            ).hexdigest()
            md5 = base64.b64decode(source["md5_base64"] or "")
            files[path] = {
                "file_id": f"{digest[:8]}-{digest[8:12]}-8{digest[12:15]}-a{digest[15:18]}-{digest[18:30]}",
                "file_path": path,
                "load_tag": "bam-intake",
                "size_bytes": source["size_bytes"],
                "checksums": (
                    [{"checksum_type": "md5", "checksum": md5.hex()}]
                    if len(md5) == 16
                    else []
                ),
                "sample_id": name.partition(".")[0],
            }
    deleted_ids = {
        line["file_id"] for line in file_loads if line["load_tag"] == "nightly-sync"
    }
    remaining = [file for file in files.values() if file["file_id"] not in deleted_ids]
    dir_sizes = defaultdict(int)
    for file in remaining:
        path, columns = file["file_path"], (
            "file_id",
            "load_tag",
            "size_bytes",
            "sample_id",
        )
        yield {"object_path": path, "file_type": "file", "md5": get_md5(file)} | {
            name: file.get(name) for name in columns
        }
        while path:
            path = path.rpartition("/")[0]
            dir_sizes[path or "/"] += file["size_bytes"]
    checksums = {
        row["dir_path"]: row["dir_md5"] for row in directory_checksums(remaining)
    }
    for path, size in dir_sizes.items():
        dir_row = {
            "object_path": path,
            "file_type": "directory",
            "size_bytes": size,
            "md5": checksums.get(path),
        }
        yield dir_row | dict.fromkeys(["file_id", "load_tag", "sample_id"])


def lookup_snapshot_files(
    snapshots, snapshot_roots, sample_info, file_catalog, file_loads, policies
):
    sample_ids = {row["sample_id"] for row in sample_info}
    loaded_file_ids = {row["file_id"] for row in file_loads}
    bam_snapshot_ids = {
        row["snapshot_id"] for row in snapshots if row["asset_name"] == "sample_bam"
    }
    bam_files = [
        file for file in file_catalog if file["file_path"].startswith("/bam_files/")
    ]

    def walk(path, files):
        """Return the entry at ``path`` and its descendants in pre-order, each with its depth in the tree."""
        entry = {"object_path": path or "/", "depth": path.count("/")}
        if files[0]["file_path"] == path:
            metadata = {name: files[0][name] for name in ("file_id", "size_bytes")}
            return [entry | metadata | {"file_type": "file", "md5": get_md5(files[0])}]
        files_by_child = defaultdict(list)
        for file in files:
            files_by_child[file["file_path"][len(path) + 1 :].split("/")[0]].append(
                file
            )
        subtrees = [
            walk(f"{path}/{name}", child_files)
            for name, child_files in files_by_child.items()
        ]
        child_md5s = "".join(
            sorted(child["md5"] for child, *_ in subtrees if child["md5"])
        )
        size = sum(child["size_bytes"] for child, *_ in subtrees)
        entry |= {"file_type": "directory", "file_id": None, "size_bytes": size}
        return [
            entry
            | {
                "md5": (
                    hashlib.md5(child_md5s.encode()).hexdigest() if child_md5s else None
                )
            },
            *sum(subtrees, []),
        ]

    for snapshot_id in (
        get_readable_snapshots(policies)["user_a@lab.example"] & bam_snapshot_ids
    ):
        roots = {
            row["root_value"]
            for row in snapshot_roots
            if row["snapshot_id"] == snapshot_id
        } & sample_ids
        snapshot_files = [
            file
            for file in bam_files
            if file["file_path"].removeprefix("/bam_files/").split(".")[0] in roots
        ]
        for entry in walk("", snapshot_files) if snapshot_files else []:
            depth = entry.pop("depth")
            requests = {"root": (depth <= 1, depth), "full": (depth >= 1, depth - 1)}
            requests["by_id"] = (
                entry["file_type"] == "file" and entry["file_id"] in loaded_file_ids,
                0,
            )
            for name, (is_match, levels_down) in requests.items():
                if is_match:
                    yield {
                        "snapshot_id": snapshot_id,
                        "request_name": name,
                        "levels_down": levels_down,
                        **entry,
                    }


def shortest_path_lengths(links, start):
    """Return the minimum hop count (at least one) from ``start`` to each reachable node."""
    distances, frontier, hops = {}, {start}, 0
    while frontier:
        hops += 1
        frontier = {
            target for node in frontier for target in links.get(node, ())
        } - distances.keys()
        distances.update(dict.fromkeys(frontier, hops))
    return distances


def donor_file_provenance(lab_records):
    links = defaultdict(set)
    ids_by_kind = defaultdict(set)
    for record in (record for record in lab_records if record["record_id"] is not None):
        ids_by_kind[record["record_kind"]].add(record["record_id"])
        for name in ("donated", "derived_ids", "used_by", "output_ids"):
            links[record["record_id"]].update(record[name] or [])
    for donor_id in ids_by_kind["donor"]:
        distances = shortest_path_lengths(links, donor_id)
        yield from (
            {
                "donor_id": donor_id,
                "file_record_id": file_id,
                "hops": distances[file_id],
            }
            for file_id in ids_by_kind["file"] & set(distances)
        )


def tokenize(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def get_readable_snapshots(policies):
    snapshots = defaultdict(set)
    for row in policies:
        if (row["resource_type"], row["policy_name"]) == ("datasnapshot", "reader"):
            snapshots[row["member_email"]].add(row["resource_id"])
    return snapshots


def get_visible_documents(sample_docs, policies, member="user_a@lab.example"):
    snapshots = get_readable_snapshots(policies)[member]
    return [
        document
        for document in sample_docs
        if snapshots & set(document["snapshot_ids"] or [])
    ]


def alignment_distance(left, right):
    table = {(i, 0): i for i in range(len(left) + 1)} | {
        (0, j): j for j in range(len(right) + 1)
    }
    for i, a in enumerate(left, 1):
        for j, b in enumerate(right, 1):
            table[i, j] = min(
                table[i - 1, j] + 1, table[i, j - 1] + 1, table[i - 1, j - 1] + (a != b)
            )
            if i > 1 and j > 1 and (a, b) == (right[j - 2], left[i - 2]):
                table[i, j] = min(table[i, j], table[i - 2, j - 2] + 1)
    return table[len(left), len(right)]


def search_fuzzy(sample_docs, policies):
    doc_terms = {
        document["root_id"]: set(tokenize(document["notes"]))
        for document in get_visible_documents(sample_docs, policies)
    }
    nearest = sorted(
        (alignment_distance(term, "coverage"), term)
        for term in set().union(*doc_terms.values())
    )[:50]
    expansions = {term: distance for distance, term in nearest if distance <= 2}
    for root_id, terms in doc_terms.items():
        if matches := sorted(terms & set(expansions)):
            yield {
                "root_id": root_id,
                "matched_terms": matches,
                "distance": min(expansions[term] for term in matches),
            }
