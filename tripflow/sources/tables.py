"""Readers for the input tables in a data folder, each stored as ``NAME.parquet`` (a file or a folder of files)."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripflow.sources import schemas

TABLE_SCHEMAS = {
    "rides": schemas.RIDES,
    "committed_rides": schemas.COMMITTED_RIDES,
    "ride_feed": schemas.RIDE_FEED,
    "meter_trips": schemas.METER_TRIPS,
    "stored_summaries": schemas.SUMMARY,
    "boroughs": schemas.BOROUGHS,
    "rate_card": schemas.RATE_CARD,
    "code_lists": schemas.CODE_LISTS,
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema. Columns are resolved by name, without schema inference."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rides")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return (
        spark.range(1)
        .selectExpr(
            *(f"CAST(NULL AS {f.dataType.simpleString()}) {f.name}" for f in schema)
        )
        .limit(0)
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from Python rows, using Arrow to avoid starting a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
