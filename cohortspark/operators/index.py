"""Index storage: one Parquet row per document, persisted with its mapping and tokens.

Every file is sorted by ``root_id`` and has a Bloom filter on it, so a fetch by id skips nearly all row groups.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from cohortspark.functions.arrays import is_one_of
from cohortspark.operators.lookups import (
    LookupKeys,
    cluster_by_key,
    bloom_filter_options,
)
from cohortspark.operators.mapping import (
    OPEN_FIELDS,
    FieldMapping,
    apply_mapping,
    describe_fields,
    mapping_from_schema,
    get_open_field,
    drop_token_columns,
)
from cohortspark.sources.tables import DELETED, IdempotencyKey, StoredTable
from cohortspark.sources.workspace import Workspace

# Metadata note holding the path from an index to its workspace. The path is relative, so a copied workspace
# governs its own copy of the index.
_GOVERNED_BY = "_GOVERNED_BY"


class Index:
    """An index stored in the directory ``path``. A failed write leaves it unchanged."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path, options=bloom_filter_options("root_id"))
        self.path = self._table.folder.path
        self._open_types = StoredTable(spark, f"{self.path}/{OPEN_FIELDS}")
        self._way_home: str | None = None

    @classmethod
    def of(cls, workspace: Workspace, name: str) -> "Index":
        """Open an index in a workspace. The first write binds it to the workspace's policies and snapshot catalog."""
        index = cls(workspace.spark, workspace.path(f"indexes/{name}"))
        index._way_home = "/".join([".."] * (name.count("/") + 2))
        return index

    def exists(self) -> bool:
        return self._table.exists()

    def governor(self) -> Workspace | None:
        """Return the workspace whose access policies apply to this index, regardless of how it was opened."""
        relative_path = self._table.folder.read_note(_GOVERNED_BY)
        return (
            Workspace(
                self._table.spark, (self._table.folder / relative_path).qualified()
            )
            if relative_path
            else None
        )

    def create(
        self, mapping: Mapping[str, FieldMapping], documents: DataFrame | None = None
    ) -> "Index":
        """Create a new index, optionally populated with ``documents``. System fields are added to its mapping."""
        if self.exists():
            raise FileExistsError(f"there is an index at {self.path} already")
        if documents is None:
            self._tie()
            self._table.declare(
                apply_mapping(self._table.spark.range(0).drop("id"), mapping).schema
            )
        else:
            self.write(documents, mapping)
        return self

    def read(self, open_fields: Sequence[str] = ()) -> DataFrame:
        """Read all documents with their search tokens, adding the requested ``open_fields`` as columns.

        Column names are case-insensitive, so a field that collides with an existing column, ignoring case,
        is prefixed with ``open_``.
        """
        documents = self._table.read()
        if not open_fields:
            return documents
        types = dict(
            self.open_types().filter(col("field_name").isin(*open_fields)).collect()
        )
        if unknown := set(open_fields) - set(types):
            raise LookupError(f"the index has no open fields {sorted(unknown)}")
        existing_columns = {name.lower() for name in documents.columns}
        columns = {
            f"open_{name}" if name.lower() in existing_columns else name: name
            for name in open_fields
        }
        return documents.withColumns(
            {
                column: get_open_field(name, types[name])
                for column, name in columns.items()
            }
        )

    def fetch(self, ids: Collection[str] | LookupKeys) -> DataFrame:
        """Fetch documents by root id, without access filtering."""
        return (
            ids.look_up(self._table.read)
            if isinstance(ids, LookupKeys)
            else self._table.read(is_one_of("root_id", ids))
        )

    def open_types(self) -> DataFrame:
        """Return the ``field_name`` and ``json_type`` of every open field."""
        if self._open_types.exists():
            return self._open_types.read()
        return self._table.spark.range(0).selectExpr(
            "string(NULL) AS field_name", "string(NULL) AS json_type"
        )

    def mapping(self) -> dict[str, FieldMapping]:
        return mapping_from_schema(self._table.schema())

    def show(self) -> DataFrame:
        return describe_fields(self.read())

    def write(
        self, documents: DataFrame, mapping: Mapping[str, FieldMapping] | None = None
    ) -> DataFrame:
        """Overwrite the index with ``documents`` and return them as stored. ``mapping`` defaults to the stored one."""
        self._tie()
        return self._table.replace(
            _prepare_index_layout(
                documents, self.mapping() if mapping is None else mapping
            )
        )

    def put(
        self,
        documents: DataFrame,
        progress: IdempotencyKey | None = None,
        in_ranges: bool = True,
    ) -> DataFrame:
        """Upsert whole documents by root id, writing only those documents. New fields extend the index schema.

        With ``in_ranges``, files are range-partitioned by id, which requires sampling and shuffling the
        documents. Otherwise they are computed once and written from their current partitions, and a fetch
        checks the Bloom filter of every file.
        """
        self._tie()
        return self._table.upsert(
            _prepare_index_layout(documents, self.mapping(), in_ranges),
            ["root_id"],
            progress,
        )

    def delete(self, ids: DataFrame) -> None:
        """Remove the documents whose ``root_id`` is in ``ids``."""
        ids_to_delete = cluster_by_key(
            ids.select("root_id").dropna().distinct(), "root_id"
        )
        self._table.upsert(ids_to_delete.withColumn(DELETED, lit(True)), ["root_id"])

    def add_fields(self, fields: Mapping[str, FieldMapping]) -> None:
        """Add fields to the schema without rewriting any documents. They are null in existing documents."""
        mapping = self.mapping()
        columns = self._table.schema().names
        for name, field_mapping in fields.items():
            if name in columns and mapping.get(name) != field_mapping:
                raise TypeError(
                    f"field {name} exists and cannot be declared otherwise without rewriting the index"
                )
        self._table.declare(apply_mapping(self.read(), {**mapping, **fields}).schema)

    def add_seen_fields(self, comparison: DataFrame) -> None:
        """Register fields marked ``added`` by ``compare_fields`` as open fields. They are null in older documents."""
        self._table.declare(StructType.fromDDL(f"{OPEN_FIELDS} map<string, string>"))
        added = comparison.filter("outcome = 'added'").selectExpr(
            "field_name", "json_types[0] AS json_type"
        )
        self._open_types.upsert(added, ["field_name"])

    def _tie(self) -> None:
        if self._way_home and not self._table.folder.read_note(_GOVERNED_BY):
            self._table.folder.write_note(_GOVERNED_BY, self._way_home)


def _prepare_index_layout(
    documents: DataFrame, mapping: Mapping[str, FieldMapping], in_ranges: bool = True
) -> DataFrame:
    """Sort documents by root id and apply the mapping. Text is analyzed last to avoid shuffling its tokens."""
    untokenized = drop_token_columns(documents)
    return apply_mapping(
        (
            cluster_by_key(untokenized, "root_id")
            if in_ranges
            else untokenized.sortWithinPartitions("root_id")
        ),
        mapping,
    )


def dump_documents(documents: DataFrame, max_documents: int | None = 10) -> DataFrame:
    """Return the first ``max_documents`` by root id, or all if None. For administrators: no access filter applies."""
    documents = drop_token_columns(documents)
    return (
        documents
        if max_documents is None
        else documents.orderBy("root_id").limit(max_documents)
    )
