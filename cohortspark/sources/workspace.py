"""The output folder for a job's tables, reports and exports."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortspark.sources.export import export_ndjson, read_export
from cohortspark.sources.folders import Folder, new_shared_folder
from cohortspark.sources.tables import StoredTable

logger = logging.getLogger(__name__)


class Workspace:
    """Named outputs under ``root``, or under a new folder in ``spark.checkpoint.dir`` if none is given."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/")
            if root
            else new_shared_folder(spark, "cohortspark").path
        )
        logger.info("working in %s", self.root)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def new_folder(self, name: str) -> str:
        """Return the path of the next unused numbered folder under ``name``."""
        return f"{self.path(name)}/{Folder(self.spark, self.path(name)).next_number()}"

    def table(self, name: str, partition_by: Sequence[str] = ()) -> StoredTable:
        return StoredTable(self.spark, self.path(f"tables/{name}"), partition_by)

    def rows(self, name: str, schema: str) -> DataFrame:
        """Read a table, or return an empty DataFrame with ``schema`` if the table does not exist."""
        table = self.table(name)
        return (
            table.read()
            if table.exists()
            else self.spark.read.schema(schema).parquet().limit(0)
        )

    def report(self, name: str) -> StoredTable:
        return StoredTable(self.spark, self.path(f"reports/{name}"))

    def quarantine(self, name: str) -> StoredTable:
        """Return the table that holds a job's rejected input and the rejection reasons."""
        return StoredTable(self.spark, self.path(f"quarantine/{name}"))

    def export(self, name: str, rows: DataFrame) -> DataFrame:
        """Export ``rows`` as newline-delimited JSON and read them back. Earlier exports of this name are kept."""
        path = self.new_folder(f"exports/{name}")
        export_ndjson(rows, path)
        return read_export(self.spark, path, rows.schema)
