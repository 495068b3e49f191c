"""CSV tables with headers at ``<folder>/<table>.csv``, each a file or a folder of part files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from holdfast.sources.files import Folder
from holdfast.sources.schemas import Schema, to_ddl

# Use RFC 4180 quoting without trimming to preserve quotes, backslashes and whitespace.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files cannot be split across tasks, so keep exported part files small.
_ROWS_PER_FILE = 1_000_000


def export_csv(rows: DataFrame, folder: str, name: str) -> None:
    """Write CSV that round-trips through ``read_csv_tables``, except empty strings become null."""
    rows.write.options(
        **_DIALECT,
        quoteAll=True,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=_ROWS_PER_FILE,
    ).csv(f"{folder}/{name}.csv")


def read_csv_tables(
    spark: SparkSession,
    folder: str,
    schemas: Mapping[str, Schema | None],
    multi_line: bool = True,
) -> dict[str, DataFrame]:
    """Read one CSV input per table, inferring the schema where it is None.

    Raises ``FileNotFoundError`` listing every missing input before anything is read. A header or
    value that does not match a declared schema fails the scan instead of producing nulls. With
    ``multi_line``, values may contain line breaks, but each file is read by a single task.
    """
    existing = set(Folder(spark, folder).names())
    missing = [f"{name}.csv" for name in schemas if f"{name}.csv" not in existing]
    if missing:
        raise FileNotFoundError(f"Missing from {folder}: {', '.join(missing)}")

    def read_csv(name: str, schema: Schema | None) -> DataFrame:
        reader = spark.read.options(
            **_DIALECT, multiLine=multi_line, enforceSchema=False, mode="FAILFAST"
        )
        reader = (
            reader.schema(to_ddl(schema))
            if schema
            else reader.option("inferSchema", True)
        )
        return widen_integers(reader.csv(f"{folder}/{name}.csv"))

    return {name: read_csv(name, schema) for name, schema in schemas.items()}


def widen_integers(rows: DataFrame) -> DataFrame:
    """Cast integer columns to bigint so their type does not depend on the values seen so far."""
    narrow_cols = [
        name for name, dtype in rows.dtypes if dtype in ("tinyint", "smallint", "int")
    ]
    return rows.withColumns({name: col(name).cast("bigint") for name in narrow_cols})
