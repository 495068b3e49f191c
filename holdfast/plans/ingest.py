"""Jobs that ingest CSV files and uploads into typed tables and run data quality checks."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, min_by

from holdfast.functions.columns import stack_entries
from holdfast.operators.csv_lines import infer_column_types, parse_lines
from holdfast.operators.keys import audit_columns, audit_keys, union_all
from holdfast.operators.skew import salted_join
from holdfast.plans.settings import KEY
from holdfast.session import run_concurrently, unique_folder_path, materialize
from holdfast.sources import schemas
from holdfast.sources.csv_files import export_csv, read_csv_tables
from holdfast.sources.inputs import read_table
from holdfast.sources.tables import Warehouse

# Tables required for a complete upload, each sent as <table>.csv.
UPLOADED_TABLES = {
    "customers": schemas.CUSTOMERS,
    "service_tickets": schemas.TICKETS,
    "churn_labels": schemas.LABELS,
}

SOURCE_KEYS = {
    "customers": [KEY],
    "service_tickets": ["ticket_id"],
    "churn_labels": [KEY],
    "inference_log": [KEY, "model_id", "inference_timestamp"],
}


def load_csv_folder(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    declared: Mapping[str, schemas.Schema] = UPLOADED_TABLES,
    multi_line: bool = True,
) -> DataFrame:
    """Overwrite the three raw tables from a folder of CSV files and audit the written columns.

    The schema is inferred for tables missing from ``declared``. Disable ``multi_line`` if no value
    contains a line break, so that Spark can split large files across tasks.
    """
    warehouse = Warehouse(spark, output_dir)
    table_schemas = {name: declared.get(name) for name in UPLOADED_TABLES}
    source_dfs = read_csv_tables(spark, csv_dir, table_schemas, multi_line)
    write_tasks = [partial(warehouse.save, name, df) for name, df in source_dfs.items()]
    tables = dict(zip(source_dfs, run_concurrently(spark, write_tasks)))
    audit = materialize(audit_columns(tables))
    warehouse.report(
        "loaded_tables", audit.select("table_name", "row_count").distinct()
    )
    warehouse.report(
        "customers_per_class", tables["customers"].groupBy("churn").count()
    )
    return audit


def raw_tables_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip the raw tables through CSV and audit every stored column.

    All rows and values are preserved, except that empty strings become null. The result has one
    row per table and column, computed from the written tables.
    """
    warehouse = Warehouse(spark, output_dir)
    csv_dir = unique_folder_path(warehouse.path, "csv")
    tables = {name: read_table(spark, data_dir, name) for name in UPLOADED_TABLES}
    run_concurrently(
        spark, [partial(export_csv, df, csv_dir, name) for name, df in tables.items()]
    )
    return load_csv_folder(spark, csv_dir, warehouse.path, schemas.TABLES)


def parse_uploaded_lines(lines: DataFrame, table: str) -> DataFrame:
    """Parse a table's uploaded data lines into typed columns, recording errors in ``problem``."""
    data_lines = lines.filter(
        (col("file_name") == f"{table}.csv") & (col("line_no") > 1)
    )
    return parse_lines(data_lines, UPLOADED_TABLES[table])


def upload_load_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the uploads that have all three files, quarantine bad lines, and report on each file.

    The result has one row per upload and expected file. The status is ``missing``, ``refused``
    (another file in the upload is missing) or ``loaded``. The counts come from the stored tables,
    which are overwritten on each run.
    """
    warehouse = Warehouse(spark, output_dir)
    lines = read_table(spark, data_dir, "upload_lines")
    file_summary = materialize(_summarize_expected_files(lines))
    complete_uploads = (
        file_summary.filter("status = 'loaded'").select("upload_id").distinct()
    )
    accepted_df = salted_join(
        lines, complete_uploads, "upload_id", "inner", row_id="line_id"
    )
    parse_tasks = [
        partial(materialize, parse_uploaded_lines(accepted_df, table))
        for table in UPLOADED_TABLES
    ]
    parsed_dfs = dict(zip(UPLOADED_TABLES, run_concurrently(spark, parse_tasks)))
    file_keys = ["upload_id", "file_name"]

    def load_valid_rows(table: str) -> DataFrame:
        valid_df = (
            parsed_dfs[table]
            .filter("problem IS NULL")
            .drop("problem", "line_no", "line_text")
        )
        return warehouse.save(f"uploaded_{table}", valid_df).select(
            *file_keys, lit(True).alias("loaded")
        )

    def quarantine_invalid_rows() -> DataFrame:
        combined_df = union_all(
            df.select(*lines.columns, "problem") for df in parsed_dfs.values()
        )
        rejected_df = warehouse.save(
            "upload_quarantine", combined_df.filter("problem IS NOT NULL")
        )
        return rejected_df.select(*file_keys, lit(False).alias("loaded"))

    write_tasks = [
        *(partial(load_valid_rows, table) for table in UPLOADED_TABLES),
        quarantine_invalid_rows,
    ]
    written_df = union_all(run_concurrently(spark, write_tasks))
    counts = written_df.groupBy(*file_keys).agg(
        expr("count_if(loaded) AS loaded_rows"),
        expr("count_if(NOT loaded) AS rejected_rows"),
    )
    return file_summary.join(counts, file_keys, "left").fillna(0)


def customer_csv_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each uploaded customer line into typed columns, or report its parse error.

    The result has one row per data line of every uploaded ``customers.csv``, including duplicates.
    See ``parse_lines`` for the possible ``problem`` values.
    """
    parsed_df = parse_uploaded_lines(
        read_table(spark, data_dir, "upload_lines"), "customers"
    )
    return parsed_df.select("line_id", "problem", *schemas.CUSTOMERS)


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each uploaded file from all of its lines.

    The result has one row per file and header field. The type is the first of bigint, double and
    timestamp that fits every non-empty value, falling back to string, so a single malformed value
    can change the inferred type.
    """
    lines = read_table(spark, data_dir, "upload_lines")
    file_keys = ["upload_id", "file_name"]
    headers = (
        lines.filter("line_no = 1")
        .groupBy(*file_keys)
        .agg(min_by("line_text", "line_id").alias("line_text"))
    )
    return infer_column_types(headers, lines.filter("line_no > 1"), file_keys)


def key_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each source table's primary key and its referential integrity against customers.

    The result has one row per table. ``surplus_rows`` counts the duplicates that must be removed to
    make the key unique, and ``orphan_rows`` counts rows with a null or unknown customer.
    """
    tables = {
        name: (read_table(spark, data_dir, name), key)
        for name, key in SOURCE_KEYS.items()
    }
    return audit_keys(tables, read_table(spark, data_dir, "customers"), KEY)


def _summarize_expected_files(lines: DataFrame) -> DataFrame:
    """Return the status and data line count for each upload and expected file."""
    line_counts = lines.groupBy("upload_id").agg(
        *[
            expr(
                f"sum(int(line_no > 1)) FILTER (WHERE file_name = '{table}.csv') AS {table}"
            )
            for table in UPLOADED_TABLES
        ]
    )
    is_complete = " AND ".join(f"{table} IS NOT NULL" for table in UPLOADED_TABLES)
    entries = {
        f"{table}.csv": {
            "status": f"if({table} IS NULL, 'missing', if({is_complete}, 'loaded', 'refused'))",
            "data_lines": f"zeroifnull({table})",
        }
        for table in UPLOADED_TABLES
    }
    return line_counts.select("upload_id", stack_entries("file_name", entries))


JOBS = (
    load_csv_folder,
    raw_tables_load,
    upload_load_report,
    customer_csv_parse,
    csv_schema_inference,
    key_integrity_audit,
)
