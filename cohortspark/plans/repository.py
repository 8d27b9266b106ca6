"""Data repository tables and the schemas, assets and defaults shared by its jobs."""

from datetime import UTC, datetime
from functools import partial
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cohortspark.functions.paths import name_stem
from cohortspark.model import FLOAT, Asset, Relationship
from cohortspark.operators.access import filter_visible_documents
from cohortspark.operators.file_catalog import list_files_under
from cohortspark.operators.file_loads import BulkLoader, merge_load_results
from cohortspark.operators.frames import add_missing_columns
from cohortspark.operators.index import Index
from cohortspark.operators.lookups import LookupKeys
from cohortspark.operators.mapping import apply_mapping, keyword, text, with_tokens
from cohortspark.operators.policies import PolicyStore
from cohortspark.operators.search import SearchRequest, SearchResponse, search
from cohortspark.operators.snapshots import get_requested_roots
from cohortspark.session import run_concurrently
from cohortspark.sources.tables import StoredTable
from cohortspark.sources.workspace import Workspace

SCHEMAS = {
    "sample_info": """sample_id string, family_id string, population string, population_description string,
        super_population string, super_population_description string, gender string, relationship string,
        in_low_coverage_pilot boolean, phase1_lc_platform string, phase1_lc_centers string,
        phase1_e_platform string, phase1_e_centers string, total_lc_sequence double,
        lc_non_duplicated_aligned_coverage double, total_exome_sequence double,
        x_targets_covered_to_20x_or_greater double, verifybam_lc_omni_free double, lc_indel_ratio double,
        ebv_coverage double, lc_passed_qc boolean, e_passed_qc boolean""",
    "pedigree": """family_id string, individual_id string, paternal_id string, maternal_id string, gender bigint,
        phenotype bigint, population string, relationship string, siblings string, second_order string,
        third_order string, other_comments string""",
    "lab_records": """record_id string, record_kind string, load_tag string, aliases array<string>,
        created_at timestamp, modified_at timestamp, primary_consent string, sex string, age_lower_bound double,
        age_upper_bound double, organ string, sample_type string, activity_type string, derived_from string,
        donated array<string>, donated_by array<string>, derived_ids array<string>, used_by array<string>,
        input_ids array<string>, output_ids array<string>, file_format string, file_ref string,
        size_bytes bigint, read_count bigint""",
    "source_objects": """source_path string, target_table string, size_bytes bigint, md5_base64 string,
        updated_at timestamp, body string""",
    "file_catalog": """file_id string, file_path string, size_bytes bigint,
        checksums array<struct<checksum_type: string, checksum: string>>, created_at timestamp,
        description string, mime_type string, load_tag string""",
    "file_loads": """line_id bigint, load_tag string, job_id string, source_path string, target_path string,
        mime_type string, load_state string, file_id string, error_text string, submitted_at timestamp,
        completed_at timestamp""",
    "snapshots": """snapshot_id string, snapshot_name string, description string, created_at timestamp,
        data_project string, asset_name string""",
    "snapshot_roots": "snapshot_id string, root_value string",
    "policies": "resource_type string, resource_id string, policy_name string, member_email string",
    "policy_changes": """change_id bigint, changed_at timestamp, change_kind string, resource_type string,
        resource_id string, policy_name string, member_email string""",
    "sample_docs": """root_id string, snapshot_ids array<string>, date_created timestamp, family_id string,
        population string, population_description string, super_population string,
        super_population_description string, phase1_e_platform string, phase1_lc_centers string,
        ebv_coverage double, gender string, total_lc_sequence double, centers array<string>,
        data_files array<struct<file_format: string, platform: string, size_bytes: bigint>>, notes string""",
    "index_events": """event_seq bigint, published_at timestamp, event_kind string, root_id string,
        snapshot_id string, body string""",
}
# Workspace table that stores the results of file loads run in that workspace.
LOAD_RESULTS = "file_load_results"

INTAKE_BUCKET = "gs://intake.example/"
BAM_SOURCE = INTAKE_BUCKET + "bam/"
BAM_DIRECTORY = "/bam_files/"

# Default members for search jobs: one can read many snapshots, two can read a few, and one can read none.
ANALYST = "user_a@lab.example"
GUEST = "user_b@lab.example"
STAFF = "staff_00@lab.example"
CUSTODIAN = "keeper@lab.example"

# Default document creation timestamp, fixed so that reruns write identical documents.
BUILD_TIME = datetime(2025, 1, 1, tzinfo=UTC)

SAMPLE_PEDIGREE = Asset(
    "sample_pedigree",
    "sample_info",
    "sample_id",
    [Relationship("pedigree", "family_id", "sample_info", "family_id")],
)
SAMPLE_BAM = Asset(
    "sample_bam",
    "sample_info",
    "sample_id",
    [Relationship("sample_info", "sample_id", "bam_file", "sample_id")],
)
DONOR_LIBRARIES = Asset(
    "donor_libraries",
    "donor",
    "record_id",
    [
        Relationship("biosample", "donated_by", "donor", "record_id"),
        Relationship("biosample", "used_by", "activity", "record_id"),
        Relationship("activity", "output_ids", "library", "record_id"),
    ],
    columns=dict.fromkeys(
        ["donor", "biosample", "activity", "library"], ("record_id", "load_tag")
    ),
)
SAMPLE_ASSETS = (SAMPLE_PEDIGREE, SAMPLE_BAM)
ASSETS = (*SAMPLE_ASSETS, DONOR_LIBRARIES)

SAMPLE_MAPPING = {
    "family_id": keyword(),
    "population": keyword(),
    "population_description": text(),
    "super_population": keyword(),
    "super_population_description": text(),
    "phase1_e_platform": keyword(),
    "phase1_lc_centers": keyword(),
    "ebv_coverage": keyword(FLOAT),
}
SEARCH_MAPPING = {**SAMPLE_MAPPING, "notes": text()}


class Repository:
    """Entry point through which all jobs read the current state of a data repository.

    ``data_dir`` holds the read-only source tables, each a file or directory named ``<name>.parquet``. Jobs write
    to the workspace in ``output_dir``. A table or sample index in the workspace takes precedence over its source
    table. If ``index_path`` is set, that index is used, along with the workspace that governs it.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        index_path: str | None = None,
    ):
        self._spark = spark
        self._data_dir = str(data_dir).rstrip("/")
        self._chosen_index = Index(spark, index_path) if index_path else None
        self._workspace = self._chosen_index and self._chosen_index.governor()
        if output_dir and not self._workspace:
            self._workspace = Workspace(spark, output_dir)
        self._naming = Lock()

    @property
    def workspace(self) -> Workspace:
        """The workspace that jobs write to. If no output directory was set, a new path is generated on first use."""
        with self._naming:
            self._workspace = self._workspace or Workspace(self._spark)
        return self._workspace

    @property
    def index(self) -> Index:
        return self._chosen_index or Index.of(self.workspace, "samples")

    def __getitem__(self, table: str) -> DataFrame:
        """Read the latest version of a table with its declared schema."""
        if self._workspace and (stored := self._workspace.table(table)).exists():
            return add_missing_columns(stored.read(), SCHEMAS[table]).select(
                *StructType.fromDDL(SCHEMAS[table]).names
            )
        return self.given(table)

    def given(self, table: str) -> DataFrame:
        return self._spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def path(self, table: str) -> str:
        return f"{self._data_dir}/{table}.parquet"

    def writable(self, *tables: str) -> list[StoredTable]:
        """Return the named workspace tables, initializing any missing ones from their source tables."""
        stored = {name: self.workspace.table(name) for name in tables}
        copy_tasks = (
            partial(table.replace, self.given(name))
            for name, table in stored.items()
            if not table.exists()
        )
        run_concurrently(self._spark, *copy_tasks)
        return list(stored.values())

    def policies(self) -> PolicyStore:
        """Return a writable policy store."""
        self.writable("policies")
        return PolicyStore(self.workspace)

    def loader(self) -> BulkLoader:
        """Return a bulk loader backed by a writable file catalog."""
        (catalog,) = self.writable("file_catalog")
        return BulkLoader(
            catalog,
            self.workspace.table(LOAD_RESULTS),
            self.workspace.table("removed_files"),
        )

    def load_results(self, condition: Column | str = "true") -> DataFrame:
        """Return ``file_loads`` merged with the workspace's load results that satisfy ``condition``."""
        if (
            self._workspace
            and (results := self._workspace.table(LOAD_RESULTS)).exists()
        ):
            return merge_load_results(
                self["file_loads"], results.read().filter(condition)
            )
        return self["file_loads"]

    def dataset(self, asset: Asset) -> dict[str, DataFrame]:
        """Return the tables that an asset's snapshots are extracted from, keyed by name."""

        def read_table(name: str) -> DataFrame:
            if name == "bam_file":
                return self.bam_file_table()
            return self[name] if name in SCHEMAS else self.lab_records(name)

        return {
            name: read_table(name)
            for name in (asset.root_table, *(hop.to_table for hop in asset.hops()))
        }

    def snapshots_of(self, *assets: Asset) -> DataFrame:
        return self["snapshots"].filter(
            col("asset_name").isin([asset.name for asset in assets])
        )

    def sample_snapshots(self) -> DataFrame:
        """Return the catalog rows for snapshots whose roots are samples."""
        return self.snapshots_of(*SAMPLE_ASSETS)

    def roots_of(self, catalog: DataFrame) -> DataFrame:
        return get_requested_roots(catalog, self["snapshot_roots"])

    def lab_records(self, kind: str) -> DataFrame:
        return self["lab_records"].filter(col("record_kind") == kind)

    def table_files(self, *tables: str) -> DataFrame:
        """Return the source objects in the intake bucket for the given target tables."""
        return self["source_objects"].filter(col("target_table").isin(*tables))

    def bam_files(self, top_level_only: bool = False) -> DataFrame:
        return bam_files(self["file_catalog"], top_level_only)

    def bam_file_table(self) -> DataFrame:
        return bam_file_table(self["file_catalog"])

    def has_written_index(self) -> bool:
        return bool(self._chosen_index or self._workspace and self.index.exists())

    def documents(self, ids: LookupKeys | None = None) -> DataFrame:
        """Read sample documents, optionally by id, from the persisted index, or from ``sample_docs`` if there is none.

        Raises an error if ``index_path`` was set but contains no index.
        """
        if not self.has_written_index():
            return (
                ids.look_up(self["sample_docs"].where) if ids else self["sample_docs"]
            )
        indexed_docs = self.index.fetch(ids) if ids else self.index.read()
        return add_missing_columns(indexed_docs, SCHEMAS["sample_docs"])

    def sample_index(self) -> DataFrame:
        """Return sample documents with the search mapping. Text fields without stored tokens are analyzed lazily."""
        return (with_tokens if self.has_written_index() else apply_mapping)(
            self.documents(), SEARCH_MAPPING
        )

    def visible_samples(self, member: str) -> DataFrame:
        return filter_visible_documents(self.sample_index(), self["policies"], member)

    def search(
        self, member: str, request: SearchRequest, max_hits: int | None = None
    ) -> SearchResponse:
        return search(self.sample_index(), self["policies"], member, request, max_hits)


def bam_files(catalog: DataFrame, top_level_only: bool = False) -> DataFrame:
    """Return the alignment files in the catalog, with ``sample_id`` derived from the file name."""
    return list_files_under(catalog, BAM_DIRECTORY, top_level_only).withColumn(
        "sample_id", name_stem(col("file_name"))
    )


def bam_file_table(catalog: DataFrame) -> DataFrame:
    """Build the table that links samples to their alignment files."""
    return bam_files(catalog).selectExpr(
        "sample_id", "file_path AS bam_file_path", "file_id AS bam_file_ref"
    )
