"""Shared SQL fragments for the DuckDB reference queries used to verify job results.

The queries favour readability over performance and share no logic with the Spark code.
"""

from __future__ import annotations

from collections.abc import Iterable

from holdfast.sources.schemas import MODEL_INPUTS, NUMERIC_INPUTS, TEXT_INPUTS

INPUT_LIST = ", ".join(MODEL_INPUTS)


def finite(value: str) -> str:
    return f"CASE WHEN isfinite({value}::DOUBLE) THEN {value}::DOUBLE END"


def round_half_up(value: str, decimals: int) -> str:
    return f"round(({value})::DECIMAL(38, {decimals + 8}), {decimals})::DOUBLE"


def count_where(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def union_all(statements: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(statements)


def long_form(
    source: str, keys: str, numeric_cols: Iterable[str], text_cols: Iterable[str]
) -> str:
    """Build SQL that unpivots each column into rows with a finite ``number`` or a ``text`` value."""
    value_exprs = [(name, finite(name), "NULL::VARCHAR") for name in numeric_cols]
    value_exprs += [(name, "NULL::DOUBLE", name) for name in text_cols]
    return union_all(
        f"SELECT {keys}, '{name}' AS column_name, {number_sql} AS number, {text_sql} AS text FROM {source}"
        for name, number_sql, text_sql in value_exprs
    )


def current_alias_targets(alias: str) -> str:
    return f"""
        SELECT model_name, model_id FROM model_aliases WHERE alias_name = '{alias}'
        QUALIFY row_number() OVER (
            PARTITION BY model_name ORDER BY set_at DESC, change_id DESC) = 1"""


CHAMPION = f"SELECT model_id FROM ({current_alias_targets('Champion')}) WHERE model_name = 'churn_risk'"
CHALLENGER = f"SELECT model_id FROM ({current_alias_targets('Challenger')}) WHERE model_name = 'churn_risk'"


def score_rows(input_sql: str, model_ids_sql: str = CHAMPION) -> str:
    """Build SQL that scores each input row once per model.

    The query adds ``model_id``, ``churn_probability`` and ``prediction``.
    """
    return f"""
        WITH RECURSIVE numbered AS MATERIALIZED (
            SELECT *, row_number() OVER () AS row_no FROM ({input_sql})),
        readings AS MATERIALIZED ({long_form('numbered', 'row_no', NUMERIC_INPUTS, TEXT_INPUTS)}),
        tree_nodes AS MATERIALIZED (
            SELECT model_id, tree_id, generate_subscripts(nodes, 1) - 1 AS node_no,
                   unnest(nodes, recursive := true)
            FROM model_trees WHERE model_id IN ({model_ids_sql})),
        walk AS (
            SELECT row_no, tree_id, node_no FROM numbered, tree_nodes WHERE node_no = 0
            UNION ALL
            SELECT w.row_no, w.tree_id,
                   CASE WHEN coalesce(r.number <= n.threshold, r.text = n.match_level,
                                      n.missing_left)
                        THEN n.left_at ELSE n.right_at END
            FROM walk w
            JOIN tree_nodes n USING (tree_id, node_no)
            JOIN readings r ON r.row_no = w.row_no AND r.column_name = n.input_name),
        chances AS (
            SELECT row_no, model_id,
                   1 / (1 + exp(-(base_margin + sum(leaf_value ORDER BY tree_id)))) AS chance
            FROM walk JOIN tree_nodes USING (tree_id, node_no) JOIN model_versions USING (model_id)
            WHERE input_name IS NULL
            GROUP BY row_no, model_id, base_margin)
        SELECT numbered.* EXCLUDE (row_no), model_id, (chance > 0.5)::DOUBLE AS prediction,
               chance AS churn_probability
        FROM numbered JOIN chances USING (row_no)"""
