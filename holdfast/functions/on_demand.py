"""On-demand features, computed at read time by named SQL functions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from holdfast.functions.columns import quoted, text_literal


@dataclass(frozen=True)
class OnDemandFeature:
    """A SQL UDF shared by training, serving and ad hoc SQL. Spark inlines it into the plan."""

    name: str
    parameters: Mapping[str, str]
    returns: str
    body: str
    description: str = ""

    @property
    def definition(self) -> str:
        """The SQL statement that registers the function in a session."""
        parameters = ", ".join(
            f"{quoted(name)} {dtype}" for name, dtype in self.parameters.items()
        )
        return (
            f"CREATE OR REPLACE TEMPORARY FUNCTION {quoted(self.name)}({parameters}) "
            f"RETURNS {self.returns} COMMENT {text_literal(self.description)} RETURN {self.body}"
        )

    def register(self, spark: SparkSession) -> None:
        """Register the function in the session, replacing any existing one with the same name."""
        spark.sql(self.definition)

    def add_to(self, df: DataFrame, **bindings: str) -> DataFrame:
        """Add or recompute the feature column.

        Each parameter reads the column of the same name unless overridden in ``bindings``.
        """
        self.register(df.sparkSession)
        columns = {name: name for name in self.parameters} | bindings
        arguments = ", ".join(
            f"{name} => {quoted(column)}" for name, column in columns.items()
        )
        return df.withColumn(self.name, expr(f"{quoted(self.name)}({arguments})"))
