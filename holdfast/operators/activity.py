"""Aggregate features over an entity's events, such as a customer's tickets or orders.

Events are first reduced to additive totals. These support partial aggregation across tasks, so hot
keys do not cause skew, and totals from separate loads can be merged incrementally.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    greatest,
    lead,
    lit,
    try_divide,
    zeroifnull,
)

from holdfast.functions.columns import aliased_expressions, quoted
from holdfast.functions.numeric import finite_or_null_sql
from holdfast.operators.skew import (
    repartition_by_keys,
    shuffle_hash_join,
    salt_hot_keys,
    task_count,
)

# History rows are narrow, so this many count as a single row when sizing tasks.
_HISTORY_ROWS_PER_ROW = 4


@dataclass(frozen=True)
class ActivitySpec:
    """Defines the activity features to compute per ``key``.

    ``counts`` maps each feature to a SQL predicate selecting the events to count. ``means`` maps
    each feature to the column whose finite values are averaged.
    """

    key: str
    time_col: str
    counts: Mapping[str, str]
    means: Mapping[str, str] = field(default_factory=dict)

    @property
    def feature_names(self) -> list[str]:
        return [*self.counts, *self.means]

    @property
    def mean_parts(self) -> list[str]:
        """Names of the sum and count columns used to compute the means."""
        return [
            f"{name}_{suffix}" for name in self.means for suffix in ("sum", "count")
        ]

    @property
    def total_names(self) -> list[str]:
        return [*self.counts, *self.mean_parts]

    def totals(self, events_df: DataFrame) -> DataFrame:
        """Aggregate batch or streaming events into additive totals per key."""
        return events_df.groupBy(self.key).agg(*self._aggregates())

    def summarise(self, events_df: DataFrame, latest_col: str) -> DataFrame:
        """Compute features and the latest event time per key with events. Means of no values are null."""
        latest_time = F.max(self.time_col).alias(latest_col)
        totals_df = events_df.groupBy(self.key).agg(*self._aggregates(), latest_time)
        return self._with_means(totals_df).select(
            self.key, *self.feature_names, latest_col
        )

    def with_features(self, totals_df: DataFrame) -> DataFrame:
        """Derive features from totals, filling null totals and means with 0."""
        return self._with_means(totals_df).fillna(0, [*self.total_names, *self.means])

    def attach(self, entities_df: DataFrame, events_df: DataFrame) -> DataFrame:
        """Add features and totals to every entity, including those with no events."""
        return self.with_features(
            entities_df.join(self.totals(events_df), self.key, "left")
        )

    def updated(self, stored_df: DataFrame, new_events_df: DataFrame) -> DataFrame:
        """Apply new events to a stored ``attach`` result and return only the updated rows."""
        deltas_df = self.totals(new_events_df).withColumnsRenamed(
            {name: f"_new_{name}" for name in self.total_names}
        )
        merged_df = shuffle_hash_join(
            stored_df, deltas_df, self.key, "inner", new_events_df.count()
        ).withColumns(
            {name: col(name) + zeroifnull(f"_new_{name}") for name in self.total_names}
        )
        return self.with_features(merged_df).select(*stored_df.columns)

    def as_of(
        self,
        entities_df: DataFrame,
        events_df: DataFrame,
        cutoff_col: str,
        excluded_col: str,
    ) -> DataFrame:
        """Compute point-in-time features from events strictly before each entity's cutoff.

        ``excluded_col`` counts the entity's remaining events, including those with a null timestamp.
        """
        cutoffs_df = entities_df.select(self.key, cutoff_col)
        before_cutoff = f"nvl({quoted(self.time_col)} < {quoted(cutoff_col)}, false)"
        num_tasks = task_count(
            events_df.sparkSession, events_df.count() + cutoffs_df.count()
        )
        events_df, salted_cutoffs_df, keys = salt_hot_keys(
            events_df.dropna(subset=self.key), cutoffs_df, self.key
        )
        totals_df = (
            repartition_by_keys(events_df, num_tasks, *keys)
            .join(repartition_by_keys(salted_cutoffs_df, num_tasks, *keys), keys)
            .groupBy(*keys)
            .agg(
                *self._aggregates(before_cutoff),
                count_if(~expr(before_cutoff)).alias(excluded_col),
            )
        )
        totals_df = self._unsalted(totals_df, num_tasks, keys)
        features_df = self.with_features(
            repartition_by_keys(cutoffs_df, num_tasks, self.key).join(
                totals_df, self.key, "left"
            )
        )
        return features_df.fillna(0, excluded_col).select(
            self.key, cutoff_col, *self.feature_names, excluded_col
        )

    def history(
        self, entities_df: DataFrame, events_df: DataFrame, dates: Sequence[date]
    ) -> DataFrame:
        """Compute a feature snapshot per entity and ``as_of`` date from the events before that date.

        Each event is aggregated once, under the first date that includes it. Running sums are
        computed only for dates on which an entity changes, then forward-filled to the other dates.
        Output rows per task are bounded because a write partitioned by date has to sort them.
        """
        dates = sorted(set(dates))
        date_index_sql = " + ".join(
            f"int({quoted(self.time_col)} >= DATE '{day}')" for day in dates
        )
        weighted_output_rows = entities_df.count() * len(dates) // _HISTORY_ROWS_PER_ROW
        num_tasks = task_count(
            events_df.sparkSession, max(events_df.count(), weighted_output_rows)
        )
        indexed_df = events_df.withColumn("step", expr(date_index_sql)).filter(
            col("step") < len(dates)
        )
        # Give each entity a sentinel row before the first date, which also marks its key as known.
        sentinels_df = entities_df.select(self.key, lit(-1).alias("step"))
        indexed_df, sentinels_df, keys = salt_hot_keys(
            indexed_df, sentinels_df, self.key
        )
        deltas_df = (
            repartition_by_keys(
                sentinels_df.unionByName(indexed_df, allowMissingColumns=True),
                num_tasks,
                *keys,
            )
            .groupBy(*keys, "step")
            .agg(*self._aggregates("step >= 0"))
        )
        running_window = Window.partitionBy(self.key).orderBy("step")
        changes_df = self._unsalted(deltas_df, num_tasks, keys, "step").select(
            self.key,
            (F.min("step").over(running_window) < 0).alias("known"),
            greatest("step", lit(0)).alias("since"),
            lead("step", 1, len(dates)).over(running_window).alias("until"),
            *[
                F.sum(name).over(running_window).alias(name)
                for name in self.total_names
            ],
        )
        snapshot_dates = F.slice(
            lit(dates), col("since") + 1, col("until") - col("since")
        )
        return self.with_features(changes_df.filter("known")).select(
            self.key, explode(snapshot_dates).alias("as_of"), *self.feature_names
        )

    def _unsalted(
        self,
        totals_df: DataFrame,
        num_tasks: int,
        keys: Sequence[str],
        *extra_keys: str,
    ) -> DataFrame:
        """Re-aggregate totals by the entity key and ``extra_keys`` if ``keys`` includes a salt."""
        if len(keys) == 1:
            return totals_df
        sums = [
            F.sum(name).alias(name)
            for name in totals_df.columns
            if name not in (*keys, *extra_keys)
        ]
        return (
            repartition_by_keys(totals_df, num_tasks, self.key)
            .groupBy(self.key, *extra_keys)
            .agg(*sums)
        )

    def _aggregates(self, filter_sql: str = "true") -> list[Column]:
        """Build the aggregate expressions for events matching ``filter_sql``."""
        exprs = {
            name: f"count_if({filter_sql} AND ({predicate}))"
            for name, predicate in self.counts.items()
        }
        for name, column in self.means.items():
            value_sql = f"if({filter_sql}, {finite_or_null_sql(column)}, null)"
            exprs |= {
                f"{name}_sum": f"sum({value_sql})",
                f"{name}_count": f"count({value_sql})",
            }
        return aliased_expressions(exprs)

    def _with_means(self, totals_df: DataFrame) -> DataFrame:
        return totals_df.withColumns(
            {name: try_divide(f"{name}_sum", f"{name}_count") for name in self.means}
        )
