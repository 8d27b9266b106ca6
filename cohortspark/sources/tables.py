"""Parquet tables with atomic writes.

Spark cannot overwrite a Parquet folder while reading it, and a failed overwrite loses the data.
Each write therefore goes to a new numbered folder and is committed by a manifest in that folder, which
lists the folders that now make up the table. Writes never delete files. Concurrent writers are not supported.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, StructType

from cohortspark.sources.folders import Folder

DELETED = "_deleted"
_MANIFEST = "_MANIFEST"

# Upserts are merged on every read, so they are compacted once this many are pending.
MAX_PENDING_UPSERTS = 16


class IdempotencyKey(NamedTuple):
    """Identifies a write as step ``step`` of ``job``. A table skips steps at or before the last one committed."""

    job: str
    step: int = 0


@dataclass
class _Manifest:
    schema: dict | None = None
    key: list[str] = field(default_factory=list)
    # Oldest first. A part is the folder of one upsert, or the folders of consecutive appends.
    parts: list[dict] = field(default_factory=list)
    progress: dict[str, int] = field(default_factory=dict)

    def has_taken(self, progress: IdempotencyKey | None) -> bool:
        return (
            progress is not None
            and self.progress.get(progress.job, -1) >= progress.step
        )

    def add_columns(self, incoming_schema: StructType) -> None:
        """Merge new columns into the schema. Changing an existing column's type is an error."""
        merged_schema = (
            StructType.fromJson(self.schema) if self.schema else StructType()
        )
        existing_types = {
            column.name.lower(): column.dataType.simpleString()
            for column in merged_schema
        }
        for column in incoming_schema:
            old_type = existing_types.get(column.name.lower())
            new_type = column.dataType.simpleString()
            if old_type is None:
                merged_schema.add(column)
            elif old_type != new_type:
                raise TypeError(
                    f"column {column.name} is {old_type} and cannot become {new_type}"
                )
        self.schema = merged_schema.jsonValue()


class StoredTable:
    """A folder-backed table with atomic writes. ``options`` are passed to Spark's Parquet writer."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._partition_by = list(partition_by)
        self._options = options or {}

    def exists(self) -> bool:
        return self._manifest().schema is not None

    def has_taken(self, progress: IdempotencyKey) -> bool:
        return self._manifest().has_taken(progress)

    def schema(self) -> StructType:
        return StructType.fromJson(self._written_manifest().schema)

    def read(self, key_filter: Column | str = "true") -> DataFrame:
        """Read the current version, optionally filtered on key columns. Later writes do not affect the result."""
        return self._read(self._written_manifest(), key_filter)

    def declare(self, schema: StructType) -> None:
        """Add the columns in ``schema``, creating an empty table if needed. New columns are null in existing rows."""
        manifest = self._manifest()
        manifest.add_columns(schema)
        (self.folder / self.folder.next_number()).write_note(
            _MANIFEST, json.dumps(asdict(manifest))
        )

    def create(self, rows: DataFrame) -> DataFrame:
        """Create the table from ``rows`` if it does not exist, and return its contents."""
        return self.read() if self.exists() else self.replace(rows)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as written. They may be derived from the table itself."""
        return self._write(rows, _Manifest(progress=self._manifest().progress))

    def append(
        self, rows: DataFrame, progress: IdempotencyKey | None = None
    ) -> DataFrame:
        """Append ``rows`` and return them as written. Columns missing from either side are read as null."""
        manifest = self._manifest()
        return (
            rows.limit(0)
            if manifest.has_taken(progress)
            else self._write(rows, manifest, progress)
        )

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        progress: IdempotencyKey | None = None,
    ) -> DataFrame:
        """Replace all existing rows for each key in ``rows``. Only the delta is written and returned.

        A row whose ``_deleted`` column is true is a tombstone: it only deletes the existing rows for its key.
        """
        manifest = self._manifest()
        if manifest.has_taken(progress):
            return rows.limit(0)
        if manifest.key not in ([], list(key)):
            raise ValueError(
                f"{self.folder.path} is keyed by {manifest.key}, not {list(key)}"
            )
        if sum(part["upsert"] for part in manifest.parts) >= MAX_PENDING_UPSERTS:
            self._fold(manifest)
        manifest.key = list(key)
        return self._write(rows, manifest, progress, upsert=True)

    def _read(
        self, manifest: _Manifest, key_filter: Column | str = "true"
    ) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        if not any(part["upsert"] for part in manifest.parts):
            scans = [self._scan(schema, part["folders"]) for part in manifest.parts]
            return reduce(
                DataFrame.unionByName, scans or [self._scan(schema, [])]
            ).filter(key_filter)

        schema.add(DELETED, BooleanType())
        scans = []
        upserted_keys = []
        key_aliases = {name: f"_key_{i}" for i, name in enumerate(manifest.key)}
        for part_index, part in enumerate(manifest.parts):
            scans.append(
                self._scan(schema, part["folders"])
                .filter(key_filter)
                .withColumn("_part", lit(part_index))
            )
            if part["upsert"] and part_index > 0:
                upserted_keys.append(
                    scans[-1]
                    .select(*key_aliases, "_part")
                    .toDF(*key_aliases.values(), "_upserted_in")
                )
                last_upsert = part_index
        if upserted_keys:
            # Rows from the last upsert onward cannot be superseded, so exclude them from the anti join.
            is_superseded = [
                col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
            ]
            is_superseded.append(col("_part") < col("_upserted_in"))
            older_rows = reduce(DataFrame.unionByName, scans[:last_upsert])
            scans[:last_upsert] = [
                older_rows.join(
                    reduce(DataFrame.union, upserted_keys).distinct(),
                    is_superseded,
                    "left_anti",
                )
            ]
        return (
            reduce(DataFrame.unionByName, scans)
            .filter(f"{DELETED} IS NOT TRUE")
            .drop(DELETED, "_part")
        )

    def _fold(self, manifest: _Manifest) -> None:
        """Compact all parts after the first into one part of tombstones for upserted keys and one of live rows."""
        base_part, *delta_parts = manifest.parts
        schema = StructType.fromJson(manifest.schema)
        upsert_scans = (
            self._scan(schema, part["folders"])
            for part in delta_parts
            if part["upsert"]
        )
        upserted = reduce(DataFrame.unionByName, upsert_scans)
        tombstones = (
            upserted.select(*manifest.key, *self._partition_by)
            .distinct()
            .withColumn(DELETED, lit(True))
        )
        live_rows = self._read(_Manifest(manifest.schema, manifest.key, delta_parts))
        manifest.parts = [base_part]
        self._add_part(tombstones, manifest, upsert=True)
        self._add_part(live_rows.hint("rebalance"), manifest, upsert=False)

    def _write(
        self,
        rows: DataFrame,
        manifest: _Manifest,
        progress: IdempotencyKey | None = None,
        upsert: bool = False,
    ) -> DataFrame:
        manifest.add_columns(rows.drop(DELETED).schema)
        name = self._add_part(rows, manifest, upsert)
        if progress is not None:
            manifest.progress[progress.job] = progress.step
        (self.folder / name).write_note(_MANIFEST, json.dumps(asdict(manifest)))
        return self._scan(rows.schema, [name])

    def _add_part(self, rows: DataFrame, manifest: _Manifest, upsert: bool) -> str:
        name = self.folder.next_number()
        writer = rows.write.options(**self._options)
        writer.parquet(
            self.folder.start(name).path, partitionBy=self._partition_by or None
        )
        # Spark cannot read two partitioned folders in one scan.
        if (
            upsert
            or self._partition_by
            or not manifest.parts
            or manifest.parts[-1]["upsert"]
        ):
            manifest.parts.append({"upsert": upsert, "folders": []})
        manifest.parts[-1]["folders"].append(name)
        return name

    def _manifest(self) -> _Manifest:
        for name in self.folder.numbered():
            if manifest_json := (self.folder / name).read_note(_MANIFEST):
                return _Manifest(**json.loads(manifest_json))
        return _Manifest()

    def _written_manifest(self) -> _Manifest:
        manifest = self._manifest()
        if manifest.schema is None:
            raise FileNotFoundError(f"no table has been written to {self.folder.path}")
        return manifest

    def _scan(self, schema: StructType, names: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder.path}/{name}" for name in names)
        )
