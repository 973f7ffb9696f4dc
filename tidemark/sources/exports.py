"""JSON exports of raw records, partitioned by country, for backup and debugging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.schemas import FILE_REGISTRY_SCHEMA
from tidemark.sources.folders import to_safe_folder_name, limit_listing_tasks
from tidemark.sources.tables import spread

# API records keep their envelope as the original string so that it can be restored byte for byte.
EXPORT_RECORD_SCHEMA = (
    f"store string, {FILE_REGISTRY_SCHEMA}, checksum string, payload string"
)

_PARTITION_COLUMN = "country_folder"
_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_export(
    payloads_df: DataFrame, registry_df: DataFrame, export_dir: str
) -> None:
    """Write one JSON line per vintage to `export_dir`, which must not already exist."""
    records_df = (
        payloads_df.selectExpr("*", "'api' AS store", "freq AS frequency")
        .unionByName(
            registry_df.selectExpr("*", "'file' AS store"), allowMissingColumns=True
        )
        .to(StructType.fromDDL(EXPORT_RECORD_SCHEMA))
    )
    # Only the partition value is sanitized; records keep their exact country. Rebalancing splits skewed partitions.
    output_df = records_df.selectExpr(
        "*", f"{to_safe_folder_name('country')} AS {_PARTITION_COLUMN}"
    )
    spread(
        output_df.hint("rebalance", _PARTITION_COLUMN), _PARTITION_COLUMN
    ).write.options(**_JSON_OPTIONS).partitionBy(_PARTITION_COLUMN).json(export_dir)


def read_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the records of an export. A malformed line fails the read instead of producing nulls."""
    limit_listing_tasks(spark)
    return (
        spark.read.schema(EXPORT_RECORD_SCHEMA)
        .options(**_JSON_OPTIONS, mode="FAILFAST", recursiveFileLookup=True)
        .json(export_dir)
    )
