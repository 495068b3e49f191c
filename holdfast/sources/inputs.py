"""Input tables at ``<folder>/<name>.parquet``, each a Parquet file or a folder of part files."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.sources.files import Folder
from holdfast.sources.schemas import TABLES, Schema, to_ddl
from holdfast.sources.tables import Warehouse


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if none is declared.

    ``folder`` may also be another job's output folder, so that jobs can be chained.
    """
    table = Warehouse(spark, folder).table(name)
    if table.exists():
        return table.read()
    reader = spark.read.schema(to_ddl(TABLES[name])) if name in TABLES else spark.read
    return reader.parquet(f"{folder}/{name}.parquet")


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, with its declared schema."""
    if not Folder(spark, folder).has(f"{name}.parquet"):
        raise FileNotFoundError(f"There is no table {name}.parquet in {folder}")
    reader = spark.readStream.schema(to_ddl(TABLES[name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a single-file path, but accepts a glob that matches it.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def file_fingerprint(spark: SparkSession, folder: str, *names: str) -> str:
    """Hash the tables' file names, sizes and modification times without reading the contents."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load([f"{folder}/{name}.parquet" for name in names])
    digest = xxhash64("_metadata.file_name", "length", "modificationTime").cast(
        "decimal(38)"
    )
    return "{} files {}".format(*files_df.agg(count("*"), F.sum(digest)).first())


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping], schema: Schema
) -> DataFrame:
    """Create a small DataFrame of settings or metadata, using Arrow to avoid Python workers."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    arrow_table = pa.Table.from_pylist(
        list(records), schema=to_arrow_schema(spark_schema)
    )
    return spark.createDataFrame(arrow_table, spark_schema)
