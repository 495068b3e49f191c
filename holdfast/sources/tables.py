"""Output tables stored as plain Parquet folders, with crash-safe writes.

``<folder>/<name>.parquet`` contains only a table's current rows, so any tool can read it. Spark's
``overwrite`` mode deletes the old data before the new data exists. Here new data is staged first
and then renamed into place. The renames are recorded in a write-ahead log, so the next reader or
writer can complete an interrupted commit. Replaced data is moved to the staging folder and never
deleted. Each table supports one writer at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from holdfast.functions.columns import quoted, unique_column_name
from holdfast.operators.skew import shuffle_hash_join
from holdfast.reporting import log_table, logger
from holdfast.session import unique_folder_path, materialize, shared_folder
from holdfast.sources.files import Folder

STAGING = "_staging"

_STATE_FILE = "_table.json"


@dataclass(frozen=True)
class TableVersion:
    """Table metadata after the ``number``-th write. Properties are committed with the data."""

    number: int = 0
    schema: dict = field(default_factory=dict)
    properties: dict = field(default_factory=dict)


class Table:
    """A Parquet table. Write methods store extra keyword arguments as table properties."""

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.spark, self.name = spark, name
        self.path = f"{folder}/{name}.parquet"
        self._folder = Folder(spark, folder)
        self._home = f"{name}.parquet"
        self._pending = f"{STAGING}/{name}/pending.json"

    @property
    def version(self) -> TableVersion:
        self._complete_renames()
        path = f"{self._home}/{_STATE_FILE}"
        return (
            TableVersion(**self._folder.read_json(path))
            if self._folder.has(path)
            else TableVersion()
        )

    @property
    def properties(self) -> dict:
        return self.version.properties

    def exists(self) -> bool:
        return self.version.number > 0

    def read(self) -> DataFrame:
        """Read the current rows in their written column order. Call again after each write."""
        version = self.version
        if not version.number:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        schema = StructType.fromJson(version.schema)
        return (
            self.spark.read.schema(schema)
            .parquet(self.path)
            .select(*map(quoted, schema.names))
        )

    def replace(
        self, rows: DataFrame, partition_by: str | None = None, **properties
    ) -> None:
        """Overwrite the table's rows, schema and properties."""
        base = TableVersion(self.version.number)
        self._commit(base, rows, self._stage(rows, partition_by), [""], properties)

    def replace_partitions(
        self,
        rows: DataFrame,
        partition_by: str,
        days: Iterable[date] = (),
        **properties,
    ) -> None:
        """Overwrite the partitions in ``rows``, and clear any in ``days`` that have no new rows."""
        base = self._version_to_extend(rows)
        staging_dir = self._stage(rows, partition_by)
        new_partitions = {
            name for name in self._folder.names(f"{staging_dir}/new") if "=" in name
        }
        partitions = sorted(new_partitions | {f"{partition_by}={day}" for day in days})
        self._commit(base, rows, staging_dir, [*partitions, _STATE_FILE], properties)

    def append(
        self, rows: DataFrame, partition_by: str | None = None, **properties
    ) -> None:
        base = self._version_to_extend(rows)
        staging_dir = self._stage(rows, partition_by)
        files = self._folder.names(f"{staging_dir}/new")
        if partition_by:
            partitions = [name for name in files if "=" in name]
            files = [
                f"{partition}/{name}"
                for partition in partitions
                for name in self._folder.names(f"{staging_dir}/new/{partition}")
            ]
        files = [name for name in files if name.endswith(".parquet")]
        self._commit(base, rows, staging_dir, [*files, _STATE_FILE], properties)

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        partition_by: str | None = None,
        **properties,
    ) -> None:
        """Upsert ``rows`` by ``keys``, rewriting only the partitions present in ``rows``."""
        base = self._version_to_extend(rows)
        if base.number:
            rows, target = materialize(rows), self.read()
            if partition_by:
                affected = [
                    value for (value,) in rows.select(partition_by).distinct().collect()
                ]
                column = target[partition_by]
                target = target.filter(
                    column.isin(affected) | (column.isNull() & (None in affected))
                )
            # Wrap the join keys in a struct to make the comparison null-safe.
            key_name = unique_column_name(target, "_key")
            join_key = struct(*keys)
            target = target.withColumn(key_name, join_key)
            source_keys = rows.select(join_key.alias(key_name))
            unmatched = shuffle_hash_join(
                target, source_keys, key_name, "left_anti", rows.count()
            )
            rows = rows.unionByName(unmatched.drop(key_name))
        write = self.replace_partitions if partition_by else self.replace
        write(rows, partition_by, **(base.properties | properties))

    def _version_to_extend(self, rows: DataFrame) -> TableVersion:
        version = self.version
        if version.number:
            schema = StructType.fromJson(version.schema).simpleString()
            if schema != rows.schema.simpleString():
                raise ValueError(
                    f"{self.path} holds {schema}, not {rows.schema.simpleString()}"
                )
        return version

    def _stage(self, rows: DataFrame, partition_by: str | None) -> str:
        staging_dir = unique_folder_path(f"{STAGING}/{self.name}", "write")
        rows.write.parquet(
            f"{self._folder.path}/{staging_dir}/new", partitionBy=partition_by
        )
        return staging_dir

    def _commit(
        self,
        base: TableVersion,
        rows: DataFrame,
        staging_dir: str,
        entries: Sequence[str],
        properties: dict,
    ) -> None:
        """Swap the staged ``entries`` into the table. An empty name means the whole folder."""
        if (
            self.version.number != base.number
            or not base.number
            and self._folder.has(self._home)
        ):
            raise FileExistsError(f"{self.path} was written by someone else")
        version = TableVersion(
            base.number + 1, rows.schema.jsonValue(), base.properties | properties
        )
        self._folder.create_json(f"{staging_dir}/new/{_STATE_FILE}", asdict(version))
        renames = []
        for entry in entries if base.number else [""]:
            renames += [(f"{self._home}/{entry}", f"{staging_dir}/replaced/{entry}")]
            renames += [(f"{staging_dir}/new/{entry}", f"{self._home}/{entry}")]
        renames = [
            (source, target) for source, target in renames if self._folder.has(source)
        ]
        renames.append((self._pending, f"{staging_dir}/completed.json"))
        self._folder.create_json(
            self._pending, {"number": version.number, "renames": renames}
        )
        self._complete_renames()

    def _complete_renames(self) -> None:
        if self._folder.has(self._pending):
            for source, target in self._folder.read_json(self._pending)["renames"]:
                try:
                    self._folder.rename(source, target)
                except OSError:
                    # An interrupted writer or a concurrent reader may have already renamed it.
                    if not self._folder.has(target):
                        raise


class Warehouse:
    """A folder of output tables. Defaults to a new folder under the cluster's shared folder."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(
            path or unique_folder_path(shared_folder(spark), "warehouse")
        ).rstrip("/")
        self.model_folder = f"{self.path}/models"
        if not path:
            logger.warning(
                "No output folder was given, so tables are written to %s", self.path
            )

    def table(self, name: str) -> Table:
        return Table(self.spark, self.path, name)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def save(self, name: str, rows: DataFrame, **options) -> DataFrame:
        """Overwrite a table and read it back."""
        table = self.table(name)
        table.replace(rows, **options)
        return table.read()

    def report(self, name: str, summary_df: DataFrame) -> DataFrame:
        """Save a job's full summary as a table alongside its output, and log it."""
        saved_df = self.save(name, summary_df)
        log_table(self.table(name).path, saved_df)
        return saved_df
