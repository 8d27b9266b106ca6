"""Parse snapshot requests from JSON files and resolve conflicts over snapshot names.

A name is claimed before anything else is written. The claim stores a fingerprint of the whole request, so an
interrupted request can be retried, while a different request for the same name is rejected.
"""

import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    bool_and,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    forall,
    get,
    isnotnull,
    isnull,
    left,
    lit,
    min_by,
    sha2,
    struct,
    to_json,
    transform,
    when,
)

from cohortspark.functions import json_values
from cohortspark.functions.arrays import evaluate_once
from cohortspark.functions.checksums import deterministic_uuid, set_digest
from cohortspark.model import NAME_PATTERN, STRING
from cohortspark.operators.frames import union_all, union_labelled
from cohortspark.operators.withdrawals import WithdrawalStore
from cohortspark.sources.json_formats import NOT_BLANK, explode_json_objects
from cohortspark.sources.raw_files import RawFiles
from cohortspark.sources.scratch import materialize, materialize_with_count
from cohortspark.sources.workspace import Workspace

CREATED = "created"
BAD_REQUEST = "bad_request"
INVALID_NAME = "invalid_name"
NAME_TAKEN = "name_taken"

_CLAIMS_TABLE = "snapshot_claims"
_CLAIM_SCHEMA = (
    "snapshot_name string, snapshot_id string, asset_name string, fingerprint string"
)
# Columns that must match across all parts of a request.
_DETAIL_COLUMNS = (
    "snapshot_name",
    "description",
    "asset_name",
    "requester",
    "submitted_at",
)
_ZONED_ISO_TIME_PATTERN = r"\A\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-]\d\d:\d\d)\z"


@dataclass(frozen=True)
class SnapshotRequests:
    """A batch of requests, normalized into three tables keyed by ``request_id`` so none has to fit in a single row.

    ``entries`` has one row per request, with ``snapshot_name``, ``description``, ``asset_name``, ``requester``,
    ``submitted_at`` and the validity flag ``is_sound``. ``roots`` has one row per ``root_value``, and
    ``readers`` has one per ``member_email``.
    """

    entries: DataFrame
    roots: DataFrame
    readers: DataFrame


def build_single_request(
    name: str, asset_name: str, roots: DataFrame, readers: Sequence[str], requester: str
) -> SnapshotRequests:
    """Build a request from the ``root_value`` column of ``roots``, using the snapshot name as its ``request_id``."""
    single_row_df = roots.sparkSession.range(1, numPartitions=1)
    details = {
        "snapshot_name": name,
        "description": None,
        "asset_name": asset_name,
        "requester": requester,
    }
    entry_df = single_row_df.select(
        *(lit(value).cast("string").alias(column) for column, value in details.items())
    )
    parts = [
        entry_df.selectExpr("*", "timestamp(NULL) AS submitted_at", "true AS is_sound"),
        roots.select("root_value"),
        single_row_df.select(
            explode(lit(list(readers)).cast("array<string>")).alias("member_email")
        ),
    ]
    request_df = materialize(union_all(parts).withColumn("request_id", lit(name)))
    return SnapshotRequests(
        *(
            request_df.dropna("all", subset=part.columns).select(
                "request_id", *part.columns
            )
            for part in parts
        )
    )


def read_requests(files: RawFiles, one_per_line: bool = False) -> SnapshotRequests:
    """Read requests from multiline JSON files, or from JSON Lines files if ``one_per_line`` is set.

    Each object has a ``name`` and a single-element ``contents`` array. That element either nests ``assetName``
    and ``rootValues`` under ``assetSpec``, or has ``source.assetName`` and its own ``rootValues``. Optional fields
    are ``readers``, ``description``, ``requester``, ``submittedAt`` (an ISO timestamp with a time zone) and ``id``.
    Objects with the same ``id`` are merged into one request, so a long list of roots can be split across
    lines and files. Objects without an ``id`` are identified by their file path and content hash.
    """
    if one_per_line:
        json_df = files.lines().filter(col("_text").rlike(NOT_BLANK))
        parse = json_values.parse_object
    else:
        json_df = explode_json_objects(files, json_values.parse_sequence(col("_body")))
        parse = json_values.as_fields

    def get_nested_fields(column: str, name: str) -> Column:
        return json_values.as_fields(json_values.field(column, name))

    json_df = json_df.withColumn("_fields", parse(col("_text")))
    json_df = json_df.withColumn(
        "_contents", json_values.as_elements(json_values.field("_fields", "contents"))
    )
    json_df = json_df.withColumn("_content", json_values.as_fields(get("_contents", 0)))
    json_df = json_df.withColumn(
        "_spec", coalesce(get_nested_fields("_content", "assetSpec"), "_content")
    )
    json_keys = {
        "request_id": "id",
        "snapshot_name": "name",
        "description": "description",
        "requester": "requester",
    }
    scalar_fields = {
        column: json_values.field("_fields", name) for column, name in json_keys.items()
    }
    scalar_fields["submitted_at"] = json_values.field("_fields", "submittedAt")
    scalar_fields["asset_name"] = json_values.field(
        coalesce(get_nested_fields("_content", "source"), "_spec"), "assetName"
    )
    array_fields = {
        "roots": json_values.field("_spec", "rootValues"),
        "readers": json_values.field("_fields", "readers"),
    }
    raw_values = struct(
        *(value.alias(name) for name, value in (scalar_fields | array_fields).items())
    )
    fallback_id = concat_ws("#", "_source_path", left(sha2("_text", 256), lit(32)))
    json_df = json_df.select(
        raw_values.alias("_given"),
        fallback_id.alias("_place"),
        array_size("_contents").alias("_sources"),
    )

    typed_columns = {
        name: json_values.typed_value(col("_given")[name], STRING)
        for name in scalar_fields
    }
    timestamp_str = typed_columns["submitted_at"]
    typed_columns["submitted_at"] = when(
        timestamp_str.rlike(_ZONED_ISO_TIME_PATTERN),
        timestamp_str.try_cast("timestamp"),
    )
    parts_df = json_df.withColumns(
        typed_columns
        | {name: _parse_string_array(col("_given")[name]) for name in array_fields}
    )
    type_check_sql = " AND ".join(
        f"(_given.{name} IS NULL) = ({name} IS NULL)"
        for name in scalar_fields | array_fields
    )
    is_valid_part = expr(f"_sources <=> 1 AND roots IS NOT NULL AND {type_check_sql}")
    parts_df = parts_df.withColumns(
        {"is_sound": is_valid_part, "request_id": coalesce("request_id", "_place")}
    )
    parts_df = materialize(parts_df.drop("_given", "_place", "_sources"))

    details = struct(*_DETAIL_COLUMNS)
    is_valid_request = bool_and("is_sound") & (F.min(details) == F.max(details))
    entries_df = parts_df.groupBy("request_id").agg(
        F.max(details).alias("_details"), is_valid_request.alias("is_sound")
    )
    return SnapshotRequests(
        entries_df.select("request_id", "_details.*", "is_sound"),
        parts_df.select("request_id", explode("roots").alias("root_value")),
        parts_df.select("request_id", explode("readers").alias("member_email")),
    )


def _parse_string_array(value: Column) -> Column:
    """Parse a JSON string array, dropping nulls. Return null if it is not an array or has non-string elements."""

    def parse_elements(elements: Column) -> Column:
        strings = transform(
            elements, lambda element: json_values.typed_value(element, STRING)
        )
        return when(forall(strings, isnotnull), strings)

    return evaluate_once(array_compact(json_values.as_elements(value)), parse_elements)


def read_claims(workspace: Workspace) -> DataFrame:
    """Read all claimed names with their assigned ``snapshot_id``, including those of unfinished requests."""
    return workspace.rows(_CLAIMS_TABLE, _CLAIM_SCHEMA)


def claim_names(
    workspace: Workspace,
    catalog: DataFrame,
    requests: SnapshotRequests,
    assets: Collection[str],
) -> DataFrame:
    """Assign each available name to its earliest request and return the entries with ``outcome`` and ``snapshot_id``.

    Requests are ordered by ``submitted_at`` (nulls last), then by id. The outcome is ``bad_request`` if the
    request is malformed or its asset is not in ``assets``; otherwise ``invalid_name``, ``name_taken`` or ``created``.
    Only ``created`` requests get a snapshot id and a persisted claim. Names in the ``catalog``, in a claim or
    used by a withdrawn snapshot are reserved permanently, so a name never refers to different data.
    """
    rejection_reason = (
        when(
            ~col("is_sound") | ~coalesce(col("asset_name").isin(*assets), lit(False)),
            BAD_REQUEST,
        )
        .when(col("snapshot_name").rlike(rf"\A{NAME_PATTERN}\z"), None)
        .otherwise(INVALID_NAME)
    )
    entries_df = materialize(
        _with_fingerprints(requests)
        .withColumn("_refusal", rejection_reason)
        .drop("is_sound")
    )

    withdrawals = WithdrawalStore(workspace)
    reserved_df = union_all(
        df.select("snapshot_name")
        for df in (catalog, read_claims(workspace), withdrawals.read())
    )
    sort_key = struct(isnull("submitted_at"), "submitted_at", "request_id")
    earliest = entries_df.filter("_refusal IS NULL").groupBy("snapshot_name")
    earliest = earliest.agg(
        *(min_by(name, sort_key).alias(name) for name in ("asset_name", "fingerprint"))
    )
    # Make the id unpredictable, so no existing grant or event can already reference it.
    snapshot_id = deterministic_uuid("snapshot_name", lit(uuid.uuid4().hex))
    new_claims_df = earliest.join(reserved_df, "snapshot_name", "left_anti").withColumn(
        "snapshot_id", snapshot_id
    )
    new_claims_df, claim_count = materialize_with_count(new_claims_df)
    if claim_count:
        workspace.table(_CLAIMS_TABLE).append(new_claims_df)

    active_claims_df = withdrawals.leave_out(read_claims(workspace)).select(
        "fingerprint", "snapshot_id"
    )
    outcome = coalesce(
        "_refusal", when(isnull("snapshot_id"), NAME_TAKEN).otherwise(CREATED)
    )
    outcomes_df = entries_df.join(active_claims_df, "fingerprint", "left").withColumn(
        "outcome", outcome
    )
    return materialize(outcomes_df.drop("fingerprint", "_refusal"))


def _with_fingerprints(requests: SnapshotRequests) -> DataFrame:
    """Add a ``fingerprint`` to each entry, ignoring how roots and readers are ordered, duplicated or split into parts."""
    list_dfs = {"root_value": requests.roots, "member_email": requests.readers}
    value_dfs = {
        name: df.select("request_id", col(name).alias("_value"))
        for name, df in list_dfs.items()
    }
    distinct_df = union_labelled(value_dfs, "_list").dropna().distinct()
    digests_df = distinct_df.groupBy("request_id").agg(
        set_digest(concat("_list", "_value")).alias("_digest")
    )
    hash_input = struct(
        "request_id", "snapshot_name", "asset_name", "requester", "_digest"
    )
    joined_df = requests.entries.join(digests_df, "request_id", "left")
    return joined_df.withColumn("fingerprint", sha2(to_json(hash_input), 256)).drop(
        "_digest"
    )
