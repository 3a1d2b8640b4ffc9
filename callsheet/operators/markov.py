"""Markov chain projection of a population using observed state transition rates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from callsheet.functions.expressions import named_columns
from callsheet.operators.frames import union_all
from callsheet.sources.scratch import store


def project_states(transitions: DataFrame, steps: int) -> DataFrame:
    """Return the expected `amount` in each `state` at each `step` from 0 to `steps`.

    Each iteration is one sparse matrix multiplication (a join and a sum). It doubles the number of
    steps computed and squares the transition matrix for the next iteration.

    Args:
        transitions: One row per `source` and `target` state with the `observed` transition count.
            Every state has a self-transition row, which counts those that stayed and holds the
            initial amount in `present`. A state with no observations is treated as absorbing.
    """
    source_total = "sum(observed) OVER (PARTITION BY source)"
    rate_expr = (
        f"coalesce(try_divide(observed, {source_total}), double(source = target))"
    )
    rates = transitions.selectExpr("source", "target", f"{rate_expr} AS amount")
    initial_amounts = transitions.filter("source = target").selectExpr(
        "0 AS step", "target", "double(present) AS amount"
    )
    # Rate rows have a `source` and amount rows a `step`. Union them so one product advances both.
    combined = store(union_all([rates, initial_amounts]))
    stride = 1
    while stride <= steps:
        transition_matrix = combined.filter("step IS NULL").selectExpr(
            "source AS via", "target AS destination", "amount AS rate"
        )
        product = (
            combined.join(transition_matrix, expr("target = via"))
            .groupBy(
                "source", *named_columns(step=f"step + {stride}", target="destination")
            )
            .agg(*named_columns(amount="sum(amount * rate)"))
        )
        combined = store(product.unionByName(combined.filter("step IS NOT NULL")))
        stride = 2 * stride
    return combined.filter(f"step <= {steps}").selectExpr(
        "step", "amount", "target AS state"
    )
