"""DuckDB queries for scaling and encoding the training set."""

from holdfast.plans.common_sql import finite
from holdfast.plans.features_sql import TRAINING_SET_LOOKUP
from holdfast.sources.schemas import NUMERIC_INPUTS, TEXT_INPUTS

_STATISTICS = [
    *(f"avg({finite(name)}) AS {name}_mean" for name in NUMERIC_INPUTS),
    *(f"stddev_pop({finite(name)}) AS {name}_spread" for name in NUMERIC_INPUTS),
    *(
        f"coalesce(list_sort(list_distinct(list({n}))), []) AS {n}_levels"
        for n in TEXT_INPUTS
    ),
]
_FITTED = f"""
    WITH examples AS ({TRAINING_SET_LOOKUP})
    SELECT * FROM examples, (SELECT {', '.join(_STATISTICS)} FROM examples WHERE split = 'train')"""

_SCALED = {
    name: f"coalesce(({finite(name)} - {name}_mean) / if({name}_spread = 0, 1, {name}_spread), 0)"
    for name in NUMERIC_INPUTS
}
_INDICATORS = {
    name: f"list_transform({name}_levels, lambda level: if(level = {name}, 1, 0))"
    for name in TEXT_INPUTS
}

STANDARD_SCALE = f"""
    SELECT customer_id, split, {', '.join(f'{sql} AS {name}' for name, sql in _SCALED.items())}
    FROM ({_FITTED})"""

ONE_HOT_ENCODE = f"""
    SELECT customer_id, split, {', '.join(f'{sql} AS {name}' for name, sql in _INDICATORS.items())}
    FROM ({_FITTED})"""

FEATURE_MATRIX = f"""
    SELECT customer_id, split, label,
           flatten([[{', '.join(_SCALED.values())}], {', '.join(_INDICATORS.values())}]) AS features
    FROM ({_FITTED})"""
