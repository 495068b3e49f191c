from __future__ import annotations

import io
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.sources.files import Folder
from holdfast.sources.inputs import create_literal_df
from holdfast.sources.schemas import TABLES, to_ddl
from holdfast.sources.tables import Table


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


@contextmanager
def stopping_at(table: str, version: int = 1, after: bool = False) -> Iterator[None]:
    """Inject and expect a job failure just before (or ``after``) a table version is committed."""
    original_create_json = Folder.create_json

    def create_json_or_fail(folder: Folder, name: str, document: dict) -> None:
        should_fail = (
            name.endswith(f"/{table}/pending.json") and document["number"] == version
        )
        if after or not should_fail:
            original_create_json(folder, name, document)
        if should_fail:
            raise SimulatedJobFailure(f"stopped at {table}")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "create_json", create_json_or_fail)
        with pytest.raises(Exception, match=f"stopped at {table}"):
            yield


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def query_duckdb(data_dir: str | Path, query: str) -> list[dict]:
    result = connect_duckdb(data_dir).execute(query)
    column_names = [column[0] for column in result.description]
    return [dict(zip(column_names, row)) for row in result.fetchall()]


def create_df(
    spark: SparkSession, schema: str, records: Iterable[Sequence]
) -> DataFrame:
    columns = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    return create_literal_df(
        spark, (dict(zip(columns, record)) for record in records), columns
    )


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def largest_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition."""
    row_counts = Counter(
        pid for (pid,) in df.selectExpr("spark_partition_id()").collect()
    )
    return max(row_counts.values()) / row_counts.total()


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that columns and rows match, ignoring row order and small floating-point errors."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(expected)
    for row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(row) == list(expected_row)
        mismatches = {
            k: (row[k], expected_row[k])
            for k in expected_row
            if not _values_match(row[k], expected_row[k])
        }
        assert not mismatches, f"{mismatches} in {expected_row}"


def copy_tables(
    source: str, target: Path, without: Sequence[str] = (), **changed: str
) -> str:
    """Symlink source tables into ``target``, replacing those in ``changed`` with query results."""
    target.mkdir(parents=True, exist_ok=True)
    for path in Path(source).glob("*.parquet"):
        if path.stem in changed:
            connect_duckdb(source).execute(
                f"COPY ({changed[path.stem]}) TO '{target / path.name}'"
            )
        elif path.stem not in without:
            (target / path.name).symlink_to(path)
    return str(target)


def write_table(
    data_dir: str | Path, name: str, columns: str, *records: Sequence
) -> None:
    """Write an input table with its declared schema, filling unlisted columns with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(to_ddl(TABLES[name])))
    rows = [dict(zip(columns.split(), record, strict=True)) for record in records]
    pq.write_table(pa.Table.from_pylist(rows, schema), f"{data_dir}/{name}.parquet")


def list_data_files(table: Table) -> set[str]:
    return {
        str(path.relative_to(table.path))
        for path in Path(table.path).rglob("part-*.parquet")
    }


def copy_with_shuffled_table(
    source: str, target: Path, table: str, num_files: int
) -> str:
    """Write ``table`` to ``target`` shuffled across ``num_files`` files, and symlink the rest."""
    arrow_table = pq.read_table(f"{source}/{table}.parquet")
    table_dir = target / f"{table}.parquet"
    table_dir.mkdir(parents=True)
    permutation = np.random.default_rng(7).permutation(len(arrow_table))
    for file_no, row_indices in enumerate(np.array_split(permutation, num_files)):
        pq.write_table(
            arrow_table.take(row_indices), table_dir / f"part-{file_no}.parquet"
        )
    for path in Path(source).glob("*.parquet"):
        if path.stem != table:
            (target / path.name).symlink_to(path)
    return str(target)


def pairwise_auc(labels: Sequence[float], scores: Sequence[float]) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    margins = scores[labels == 1, None] - scores[labels == 0]
    return float((np.sign(margins).mean() + 1) / 2)


def _sort_key(row: dict) -> list:
    """Build a sort key with non-float columns first, so rounding errors cannot reorder rows."""
    exact_values = [
        repr(value) for value in row.values() if not isinstance(value, (float, list))
    ]
    return exact_values + [
        f"{value + 0.0:.7g}" for value in row.values() if isinstance(value, float)
    ]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return type(found) is type(wanted) and found == wanted
