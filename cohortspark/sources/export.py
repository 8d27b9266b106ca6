"""Newline-delimited JSON exports that round-trip losslessly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Spark's default format would drop the microseconds.
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def export_ndjson(df: DataFrame, path: str) -> None:
    """Write one compact JSON object per row, including null fields. ``path`` must not already exist."""
    df.write.options(ignoreNullFields=False, **_JSON_OPTIONS).json(path)


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`export_ndjson`, failing on malformed lines."""
    return (
        spark.read.schema(schema).options(mode="FAILFAST", **_JSON_OPTIONS).json(path)
    )
