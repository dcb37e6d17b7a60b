"""The ride archive: plain Parquet partitioned by ingest date, on any file system or object store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.sources.filesystem import Folder
from tripflow.sources.schemas import DATE, RIDES, conform_to_schema, build_schema

INGEST_DATE = "ingest_date"
ARCHIVED_RIDES = build_schema(RIDES, ingest_date=DATE)


def export_days(rides: DataFrame, target: str) -> None:
    """Write complete ingest date partitions, overwriting matching partitions and leaving others unchanged."""
    dated_rides = conform_to_schema(rides, RIDES).withColumn(
        INGEST_DATE, F.to_date("created_at")
    )
    (
        dated_rides.hint("rebalance", INGEST_DATE)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(INGEST_DATE)
        .parquet(target)
    )


def get_latest_ingest_date(spark: SparkSession, path: str) -> date | None:
    """Return the date of the archive's latest partition, or None if there are no date partitions."""
    archive = Folder(spark, path)
    partition_values = (
        [name.partition(f"{INGEST_DATE}=")[2] for name in archive.subfolders(".")]
        if archive.exists(".")
        else []
    )
    return max(
        (
            date.fromisoformat(value)
            for value in partition_values
            if value[:1].isdigit()
        ),
        default=None,
    )


def read_archive(
    spark: SparkSession, path: str, skip_missing_files: bool = False
) -> DataFrame:
    """Return the archive as a DataFrame. Files are listed eagerly but read lazily.

    With ``skip_missing_files``, files deleted by retention between listing and reading are ignored.
    """
    return (
        spark.read.schema(ARCHIVED_RIDES)
        .option("ignoreMissingFiles", skip_missing_files)
        .parquet(path)
    )
