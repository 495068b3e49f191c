"""Monitor configuration and inputs: a log split into time windows, and its baseline."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, when

from holdfast.functions.columns import quoted, text_literal
from holdfast.functions.numeric import round_half_up

# Column holding the start date of a row's window. It is null for baseline rows.
WINDOW = "window_day"
SLICE = ("slice_key", "slice_value")

# SQL templates that truncate a date to its window start, by granularity. Weeks start on Monday.
GRANULARITIES = {
    "1 day": "{}",
    "1 week": "trunc({}, 'week')",
    "1 month": "trunc({}, 'month')",
}


def window_start(time_col: str, granularity: str = "1 day") -> Column:
    if granularity not in GRANULARITIES:
        raise ValueError(
            f"The granularity must be one of {list(GRANULARITIES)}: {granularity!r}"
        )
    return expr(GRANULARITIES[granularity].format(f"date({quoted(time_col)})"))


def collect_window_dates(df: DataFrame) -> list[date]:
    """Collect the distinct window dates in ``df``, for use as literal filters that prune scans."""
    return [
        day
        for (day,) in df.filter(isnotnull(WINDOW)).select(WINDOW).distinct().collect()
    ]


def log_type() -> Column:
    return when(isnull(WINDOW), "BASELINE").otherwise("INPUT").alias("log_type")


@dataclass(frozen=True)
class CustomMetric:
    """A user-defined SQL aggregate per window, with placeholders such as ``{{prediction_col}}``."""

    name: str
    definition: str
    output_type: str = "double"

    def aggregate(self, columns: Mapping[str, str | None]) -> Column:
        def resolve_placeholder(placeholder: re.Match) -> str:
            if not columns.get(placeholder[1]):
                raise ValueError(
                    f"Metric {self.name} needs the setting {placeholder[1]}"
                )
            return quoted(columns[placeholder[1]])

        sql = re.sub(r"\{\{\s*(\w+)\s*\}\}", resolve_placeholder, self.definition)
        return expr(sql).cast(self.output_type).alias(self.name)


@dataclass(frozen=True)
class Monitor:
    """Configuration for a monitor.

    If ``run_date`` is set, only the preceding ``lookback_days`` are monitored. Each model and each
    value of the ``slices`` columns is compared with its own baseline. ``decimals`` rounds the named
    columns in both the log and the baseline, so that floating-point noise does not count as drift.
    Jobs read the tables named by ``log_table`` and ``baseline_table``.
    """

    time_col: str
    numeric: Sequence[str] = ()
    categorical: Sequence[str] = ()
    model_col: str | None = None
    prediction_col: str | None = None
    probability_col: str | None = None
    label_col: str | None = None
    run_date: date | None = None
    lookback_days: int = 30
    granularity: str = "1 day"
    slices: Sequence[str] = ()
    custom_metrics: Sequence[CustomMetric] = ()
    decimals: Mapping[str, int] = field(default_factory=dict)
    log_table: str = "inference_log"
    baseline_table: str = "baseline_log"

    @property
    def columns(self) -> list[str]:
        return [*self.numeric, *self.categorical]

    @property
    def series(self) -> list[str]:
        """The key columns that match a row to its baseline."""
        return [
            *([self.model_col] if self.model_col else []),
            *(SLICE if self.slices else ()),
        ]

    @property
    def group(self) -> list[str]:
        """The key columns that identify a single window or baseline."""
        return [*self.series, WINDOW]

    @property
    def column_settings(self) -> dict[str, str | None]:
        """The settings that custom metrics may use as placeholders."""
        return {
            name: value for name, value in vars(self).items() if name.endswith("_col")
        }

    def watching(self, columns: Iterable[str]) -> Monitor:
        """Return a copy that monitors only ``columns``, so that the others are never read."""
        selected_cols = set(columns)
        if not selected_cols <= set(self.columns):
            raise ValueError(
                f"Not monitored: {sorted(selected_cols - set(self.columns))}"
            )
        return replace(
            self,
            numeric=[name for name in self.numeric if name in selected_cols],
            categorical=[name for name in self.categorical if name in selected_cols],
        )

    def in_lookback(self, df: DataFrame, time_col: str) -> DataFrame:
        """Filter to the lookback period before ``run_date``, or return all rows if it is unset."""
        if not self.run_date:
            return df
        event_time = col(time_col)
        dtype = df.schema[time_col].dataType
        start_date = self.run_date - timedelta(days=self.lookback_days)
        start = lit(start_date).cast(dtype)
        end = lit(self.run_date).cast(dtype)
        return df.filter((event_time >= start) & (event_time < end))

    def windows(self, log: DataFrame) -> DataFrame:
        """Filter a batch or streaming log to the lookback period and assign windows and slices."""
        df = self._rounded(self.in_lookback(log, self.time_col))
        return self._sliced(
            df.withColumn(WINDOW, window_start(self.time_col, self.granularity))
        )

    def baseline(self, df: DataFrame) -> DataFrame:
        return self._sliced(
            self._rounded(df).withColumn(WINDOW, lit(None).cast("date"))
        )

    def observe(self, log: DataFrame, baseline: DataFrame) -> DataFrame:
        """Union the windowed log with the baseline as input for the profile and drift operators."""
        return self.windows(log).unionByName(
            self.baseline(baseline), allowMissingColumns=True
        )

    def _rounded(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: round_half_up(name, scale) for name, scale in self.decimals.items()}
        )

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Emit each row once per slice, and once with a null slice key for the whole population."""
        if not self.slices:
            return df
        pairs = [
            ("null", "null"),
            *((text_literal(name), quoted(name)) for name in self.slices),
        ]
        slice_structs = ", ".join(
            f"struct(string({key}) AS slice_key, string({value}) AS slice_value)"
            for key, value in pairs
        )
        return df.selectExpr("*", f"inline(array({slice_structs}))")
