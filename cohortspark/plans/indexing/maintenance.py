"""Jobs that create, update and export the sample index.

These jobs write the index ``indexes/samples`` under ``output_dir``. If the index exists, they read from it
and write only the changed documents. Otherwise they start from the ``sample_docs`` table.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, count

from cohortspark.model import FLOAT, STRING, Table
from cohortspark.operators import indexing
from cohortspark.operators.frames import union_all
from cohortspark.operators.index import Index, dump_documents
from cohortspark.operators.mapping import FieldMapping, compare_fields, token_column
from cohortspark.operators.withdrawals import WithdrawalStore
from cohortspark.plans.repository import SAMPLE_MAPPING, SEARCH_MAPPING, Repository
from cohortspark.sources.scratch import materialize_with_count
from cohortspark.sources.tables import DELETED

PUT_FIELDS = Table(
    "put_document",
    {"family_id": STRING, "population": STRING, "notes": STRING, "ebv_coverage": FLOAT},
)


class SampleIndexJob:
    """Context for one job run: the input tables, the workspace and the sample index."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        index_path: str | None = None,
    ):
        self.repository = Repository(spark, data_dir, output_dir, index_path)
        self.workspace, self.index = self.repository.workspace, self.repository.index
        self.documents = self.repository.documents()
        self.mapping = self.index.mapping() if self.index.exists() else SEARCH_MAPPING

    def written_index(self) -> Index:
        return (
            self.index
            if self.index.exists()
            else self.index.create(self.mapping, self.documents)
        )

    def events(self, *kinds: str) -> DataFrame:
        """The logged events of these kinds. One that names a withdrawn snapshot names none."""
        events = self.repository["index_events"].filter(col("event_kind").isin(*kinds))
        return WithdrawalStore(self.workspace).blank_out(events)

    def commit(
        self, change: indexing.IndexChange, quarantine_name: str | None = None
    ) -> DataFrame:
        """Quarantine rejected rows, then update the index, so that any failure leaves the index unchanged."""
        if quarantine_name:
            self.workspace.quarantine(quarantine_name).replace(change.rejected)
        if not self.index.exists():
            return self.index.write(change.documents, self.mapping)
        changed, changed_count = materialize_with_count(change.changed)
        if changed_count:
            self.index.put(changed, in_ranges=False)
        return union_all([self.repository.documents(), changed.drop(DELETED).limit(0)])


def create_sample_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mapping: Mapping[str, FieldMapping] = SAMPLE_MAPPING,
) -> DataFrame:
    """Create the index with the given mapping, write the documents, and return its fields as read back."""
    job = SampleIndexJob(spark, data_dir, output_dir)
    return job.index.create(mapping, job.documents).show()


def analyze_text_fields(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reindex with ``notes`` as an additional full-text field, and return the tokens per document and field."""
    job = SampleIndexJob(spark, data_dir, output_dir)
    mapping = {**job.mapping, **SEARCH_MAPPING}
    text_fields = [
        name for name, field_mapping in mapping.items() if field_mapping.kind == "text"
    ]
    indexed = job.index.write(job.documents, mapping).select(
        "root_id", *(col(token_column(name)).alias(name) for name in text_fields)
    )
    analyzed = indexed.unpivot("root_id", text_fields, "field_name", "tokens").dropna(
        subset=["tokens"]
    )
    return analyzed.withColumn("token_count", array_size("tokens").cast("bigint"))


def put_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert whole documents from the JSON payloads of ``put`` events, quarantining invalid payloads."""
    job = SampleIndexJob(spark, data_dir, output_dir)
    indexed = job.commit(
        indexing.put_json_documents(job.documents, job.events("put"), PUT_FIELDS),
        "invalid_puts",
    )
    return indexed.select("root_id", "snapshot_ids", *PUT_FIELDS.columns, "put_seq")


def delete_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the documents referenced by ``delete`` events, and report the removed and remaining counts."""
    job = SampleIndexJob(spark, data_dir, output_dir)
    change = indexing.delete_documents(job.documents, job.events("delete"))
    remaining = job.documents.agg(count("*")).scalar() - col("removed")
    counts = change.changed.agg(count("*").alias("removed")).withColumn(
        "remaining", remaining
    )
    job.workspace.report("deleted_documents").replace(counts)
    return job.commit(change).select(
        "root_id", "snapshot_ids", "date_created", "population"
    )


def extend_index_fields(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    declared_fields: Mapping[str, FieldMapping] | None = None,
) -> DataFrame:
    """Add ``declared_fields`` and the fields found in ``put`` events to the mapping, and report each field's outcome.

    New fields are null in existing documents. A field with a conflicting type leaves the mapping unchanged.
    """
    job = SampleIndexJob(spark, data_dir, output_dir)
    index = job.written_index()
    if declared_fields:
        index.add_fields(declared_fields)
    payloads = job.events("put").select("event_seq", "body").distinct()
    comparison = compare_fields(index.read(), index.open_types(), payloads)
    comparison = job.workspace.report("field_outcomes").replace(comparison)
    index.add_seen_fields(comparison)
    return comparison


def dump_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_documents: int | None = None,
) -> DataFrame:
    """Export the whole index as newline-delimited JSON, with no access filter, and return it as read back."""
    job = SampleIndexJob(spark, data_dir, output_dir)
    exported = job.workspace.export(
        "samples", dump_documents(job.documents, max_documents)
    )
    return exported.select(
        "root_id",
        "snapshot_ids",
        "date_created",
        "population",
        "ebv_coverage",
        "centers",
        "notes",
    )
