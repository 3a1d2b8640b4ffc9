"""Routing of the call list into work queues."""

from pyspark.sql import DataFrame

from callsheet.functions.expressions import named_columns
from callsheet.operators.ordering import with_row_number
from callsheet.operators.skew import salted_join
from callsheet.sources.scratch import store

_ROUTE_EXPR = """CASE
    WHEN sales_motion = 'partner' THEN 'partnerships'
    WHEN sales_motion = 'verify_crm_account' THEN 'sales_ops'
    WHEN account_owner IS NOT NULL THEN 'owner'
    WHEN team_size > 0 THEN 'proposed'
    ELSE 'sales_ops'
END"""


def route_call_list(call_list_df: DataFrame, crm_df: DataFrame) -> DataFrame:
    """Assign each row to a rep or desk and compute its position in that queue.

    Unowned rows are assigned round-robin, in rank order, to the reps in their territory, or to
    all reps if they have no territory. Owned rows stay with their owner.
    """
    # Wrap the territory in a struct to make the join key null-safe.
    teams_expr = "array(struct(territory), struct(string(NULL) AS territory))"
    owners_df = crm_df.filter("account_owner IS NOT NULL")
    members_df = owners_df.selectExpr(
        f"explode({teams_expr}) AS team", "account_owner AS rep"
    ).distinct()
    numbered_reps_df = store(with_row_number(members_df, ["rep"], "seat", ["team"]))
    team_sizes_df = numbered_reps_df.groupBy("team").agg(
        *named_columns(team_size="count(*)")
    )

    output_cols = ["publisher_id", "rank", "sales_motion", "territory"]
    calls_df = store(
        call_list_df.selectExpr(
            *output_cols, "account_owner", "struct(territory) AS team"
        )
    )
    routed_df = salted_join(
        calls_df, team_sizes_df, ["team"], "left", spread_by="publisher_id"
    ).selectExpr("*", f"{_ROUTE_EXPR} AS route")
    numbered_calls_df = with_row_number(
        routed_df.filter("route = 'proposed'"), ["rank"], "turn", ["team"]
    )
    round_robin_df = store(
        numbered_calls_df.selectExpr("*", "(turn - 1) % team_size + 1 AS seat")
    )
    proposed_df = salted_join(
        round_robin_df, numbered_reps_df, ["team", "seat"], spread_by="publisher_id"
    )
    assigned_df = routed_df.filter("route <> 'proposed'").selectExpr(
        *output_cols, "route", "IF(route = 'owner', account_owner, NULL) AS rep"
    )
    queued_df = assigned_df.unionByName(
        proposed_df.select(assigned_df.columns)
    ).selectExpr("*", "IF(rep IS NULL, route, NULL) AS desk")
    return with_row_number(queued_df, ["rank"], "queue_position", ["rep", "desk"]).drop(
        "desk"
    )
