"""DuckDB SQL for the model features. Downstream steps depend on random sampling and are not covered."""

from bidsieve.model.inputs import FEATURE_COLUMNS
from bidsieve.queries.profiles_sql import CONTRACT_FEATURES


def _scale_input_sql(name: str) -> str:
    value = f"coalesce({name}, 0)::DOUBLE"
    q1, median, q3 = (
        f"quantile_cont({value}, {quantile}) OVER ()" for quantile in (0.25, 0.5, 0.75)
    )
    return f"({value} - {median}) / IF({q3} > {q1}, {q3} - {q1}, 1) AS {name}"


MODEL_INPUTS_SCALED = f"SELECT row_id, {', '.join(map(_scale_input_sql, FEATURE_COLUMNS))} FROM ({CONTRACT_FEATURES})"
