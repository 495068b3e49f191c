"""A registry of model versions and aliases, backed by three regular tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, max_by, posexplode, size, struct

from holdfast.clock import utc_now
from holdfast.models.artifacts import load_model
from holdfast.models.classifiers import Classifier, TreeEnsemble
from holdfast.models.trees import Node
from holdfast.session import run_concurrently
from holdfast.sources.inputs import create_literal_df, read_table
from holdfast.sources.schemas import MODEL_INPUTS, TABLES
from holdfast.sources.tables import Warehouse

CHAMPION = "Champion"
CHALLENGER = "Challenger"

# Loaded models are serialized with every scoring task, so limit how much is loaded at once.
MAX_LOADED_VERSIONS = 1_000
MAX_LOADED_NODES = 2_000_000

# Versions registered here also record their artifact path and input lineage. Versions and alias
# changes can carry a request key, which makes them idempotent across restarts.
_SCHEMAS = {
    "model_versions": {
        **TABLES["model_versions"],
        "tags": "map<string,string>",
        "lineage": "map<string,string>",
        "artifact": "string",
        "node_count": "bigint",
        "request_key": "string",
    },
    "model_aliases": {**TABLES["model_aliases"], "request_key": "string"},
    "model_trees": TABLES["model_trees"],
}


class AliasNotSet(LookupError):
    """Raised when a model has no version with the requested alias."""


@dataclass(frozen=True)
class ModelVersion:
    model_id: str
    name: str
    version: int
    model: Classifier


class ModelRegistry:
    """Looks up and loads model versions. ``read`` returns a registry table by name."""

    def __init__(self, spark: SparkSession, read: Callable[[str], DataFrame]):
        self.spark = spark
        self.read = read

    @staticmethod
    def open(spark: SparkSession, folder: str) -> ModelRegistry:
        """Open the registry in a folder of input tables or a training job's output folder."""
        return ModelRegistry(spark, partial(read_table, spark, folder))

    def holders(self, alias: str) -> DataFrame:
        """Return the version that ``alias`` currently points to for each model name."""
        latest_df = (
            self.read("model_aliases")
            .filter(col("alias_name") == alias)
            .groupBy("model_name")
            .agg(max_by("model_id", struct("set_at", "change_id")).alias("model_id"))
        )
        return latest_df.join(
            self.read("model_versions").drop("model_name"), "model_id"
        )

    def load(self, name: str, alias: str = CHAMPION) -> ModelVersion:
        versions = self.load_all(self.holders(alias).filter(col("model_name") == name))
        if not versions:
            raise AliasNotSet(f"Model {name} has no {alias}")
        return versions[0]

    def load_all(self, versions_df: DataFrame) -> list[ModelVersion]:
        """Load all the given versions at once. Together they must fit within the load limits."""
        return self._load(
            _collect_bounded(versions_df, MAX_LOADED_VERSIONS, "model versions")
        )

    def load_in_groups(self, versions_df: DataFrame) -> Iterator[list[ModelVersion]]:
        """Load any number of versions, yielding groups that each fit within the load limits."""
        for page in batched(versions_df.toLocalIterator(), MAX_LOADED_VERSIONS):
            node_counts = {row.model_id: row.asDict().get("node_count") for row in page}
            if uncounted_ids := [
                model_id for model_id, count in node_counts.items() if count is None
            ]:
                trees_df = self.read("model_trees").filter(
                    col("model_id").isin(uncounted_ids)
                )
                node_counts |= dict(
                    trees_df.groupBy("model_id").agg(F.sum(size("nodes"))).collect()
                )
            group, total_nodes = [], 0
            for row in page:
                node_count = node_counts[row.model_id] or 0
                if group and total_nodes + node_count > MAX_LOADED_NODES:
                    yield self._load(group)
                    group, total_nodes = [], 0
                group = [*group, row]
                total_nodes = total_nodes + node_count
            yield self._load(group)

    def _load(self, rows: Sequence[Row]) -> list[ModelVersion]:
        artifacts = {row.model_id: row.asDict().get("artifact") for row in rows}
        ids_without_artifact = [
            model_id for model_id, folder in artifacts.items() if not folder
        ]
        trees = self._trees(ids_without_artifact) if ids_without_artifact else {}

        def load_classifier(row: Row) -> Classifier:
            if artifacts[row.model_id]:
                return load_model(self.spark, artifacts[row.model_id])
            return TreeEnsemble(
                row.base_margin, list(trees[row.model_id].values()), MODEL_INPUTS
            )

        return [
            ModelVersion(r.model_id, r.model_name, r.model_version, load_classifier(r))
            for r in rows
        ]

    def _trees(self, model_ids: Sequence[str]) -> dict[str, dict[int, list[Node]]]:
        trees: dict[str, dict[int, list[Node]]] = {
            model_id: {} for model_id in model_ids
        }
        nodes_df = (
            self.read("model_trees")
            .filter(col("model_id").isin(*model_ids))
            .select("model_id", "tree_id", posexplode("nodes"))
        )
        for model_id, tree_id, _, node in sorted(
            _collect_bounded(nodes_df, MAX_LOADED_NODES, "tree nodes")
        ):
            trees[model_id].setdefault(tree_id, []).append(Node(*node))
        return trees


class WritableModelRegistry(ModelRegistry):
    """A warehouse-backed registry that supports registering new versions."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark, self._read)
        self.artifact_folder = warehouse.model_folder
        self._tables = {name: warehouse.table(name) for name in _SCHEMAS}

    def start_from(self, other: ModelRegistry) -> None:
        """Copy another registry's history into the tables that do not exist yet."""

        def copy_table(name: str) -> None:
            history_df = self._read(name).unionByName(
                other.read(name), allowMissingColumns=True
            )
            self._tables[name].replace(history_df)

        missing_tables = [
            name for name, table in self._tables.items() if not table.exists()
        ]
        run_concurrently(
            self.spark, [partial(copy_table, name) for name in missing_tables]
        )

    def registered_for(self, name: str, request_key: str) -> ModelVersion | None:
        """Return the version registered for ``request_key``, if any, so a restart can skip training."""
        if not self._tables["model_versions"].exists():
            return None
        matches_request = (col("model_name") == name) & (
            col("request_key") == request_key
        )
        return next(
            iter(self.load_all(self.read("model_versions").filter(matches_request))),
            None,
        )

    def register(
        self,
        name: str,
        artifact: str,
        description: str,
        tags: Mapping[str, str],
        lineage: Mapping[str, object],
        node_count: int,
        request_key: str | None = None,
    ) -> int:
        """Register a model artifact as the next version of ``name`` and return the version number."""
        versions_df = self.read("model_versions").filter(col("model_name") == name)
        version = _max_or_zero(versions_df, "model_version") + 1
        record = {
            "model_id": format_model_id(name, version),
            "model_name": name,
            "model_version": version,
            "created_at": utc_now(),
            "description": description,
            "tags": dict(tags),
            "lineage": {key: _as_text(value) for key, value in lineage.items()},
            "artifact": artifact,
            "node_count": node_count,
            "request_key": request_key,
        }
        self._append("model_versions", [record])
        return version

    def point_aliases(
        self,
        name: str,
        version: int,
        aliases: Sequence[str],
        request_key: str | None = None,
    ) -> None:
        """Assign aliases to a version in a single write, unless the request was already applied."""
        if not self._was_requested(name, request_key):
            self._move(name, format_model_id(name, version), aliases, request_key)

    def promote_challenger(self, name: str, request_key: str | None = None) -> bool:
        """Promote the Challenger, if any, to Champion. Return whether the request changed the alias."""
        if self._was_requested(name, request_key):
            return True
        challenger, champion = (
            self._recent(name, alias)[:1] for alias in (CHALLENGER, CHAMPION)
        )
        if should_promote := bool(challenger) and challenger != champion:
            self._move(name, challenger[0], [CHAMPION], request_key)
        return should_promote

    def roll_back(self, name: str, request_key: str | None = None) -> bool:
        """Restore the previous Champion, if any. Return whether the request changed the alias."""
        if self._was_requested(name, request_key):
            return True
        champion_ids = self._recent(name, CHAMPION)
        if can_roll_back := len(champion_ids) > 1:
            self._move(name, champion_ids[1], [CHAMPION], request_key)
        return can_roll_back

    def _recent(self, name: str, alias: str) -> list[str]:
        """Return the last two distinct model IDs assigned to an alias, most recent first."""
        matches_alias = (col("model_name") == name) & (col("alias_name") == alias)
        changes_by_version = (
            self.read("model_aliases").filter(matches_alias).groupBy("model_id")
        )
        latest_df = changes_by_version.agg(
            F.max(struct("set_at", "change_id")).alias("move")
        )
        return [row.model_id for row in latest_df.orderBy(desc("move")).take(2)]

    def _was_requested(self, name: str, request_key: str | None) -> bool:
        matches_request = (col("model_name") == name) & (
            col("request_key") == request_key
        )
        return (
            request_key is not None
            and not self.read("model_aliases").filter(matches_request).isEmpty()
        )

    def _move(
        self, name: str, model_id: str, aliases: Sequence[str], request_key: str | None
    ) -> None:
        """Append alias changes with increasing change IDs and non-decreasing timestamps."""
        changes_df = self.read("model_aliases")
        last_change_id, last_set_at = changes_df.agg(
            F.max("change_id"), F.max("set_at")
        ).first()
        now = utc_now()
        record = {
            "model_name": name,
            "model_id": model_id,
            "set_at": max(now, last_set_at or now),
            "request_key": request_key,
        }
        new_changes = enumerate(aliases, (last_change_id or 0) + 1)
        self._append(
            "model_aliases",
            [
                {**record, "change_id": change_id, "alias_name": alias}
                for change_id, alias in new_changes
            ],
        )

    def _read(self, name: str) -> DataFrame:
        table = self._tables[name]
        return (
            table.read()
            if table.exists()
            else create_literal_df(self.spark, [], _SCHEMAS[name])
        )

    def _append(self, name: str, records: list[dict]) -> None:
        self._tables[name].append(
            create_literal_df(self.spark, records, _SCHEMAS[name])
        )


def format_model_id(name: str, version: int) -> str:
    return f"{name} version {version}"


def _as_text(value: object) -> str:
    return ",".join(value) if isinstance(value, list) else str(value)


def _max_or_zero(rows: DataFrame, column: str) -> int:
    max_row = rows.select(column).orderBy(desc(column)).first()
    return max_row[0] if max_row else 0


def _collect_bounded(rows: DataFrame, limit: int, label: str) -> list[Row]:
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise ValueError(f"Cannot load more than {limit} {label} at once")
    return collected
