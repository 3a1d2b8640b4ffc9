"""Tests that the build and its checks avoid unnecessary shuffles."""

import re

import pytest

from callsheet.operators import performance
from callsheet.operators.skew import find_hot_keys, transform_by_key
from tests.builders import (
    HOME_VENDOR,
    account,
    app,
    make_df,
    make_market,
    collect_sorted_rows,
)

pytestmark = pytest.mark.usefixtures("as_at_scale")

SOURCES = {
    "app_identification": [app("a", "P", "Acme"), app("b", "P", "Acme")],
    "sdk_installs": [
        ("a", HOME_VENDOR, "2020-10-01"),
        ("b", HOME_VENDOR, "2021-05-01"),
    ],
    "crm_accounts": [account("1", "Acme")],
}


def shuffled_columns(plan):
    return set(
        re.findall(r"(\w+)#", " ".join(re.findall(r"\) Exchange\nInput .*", plan)))
    )


@pytest.fixture
def stored_market(spark):
    market = make_market(spark, **SOURCES)
    market.store_app_facts()
    market.store_rollup()
    return market


def test_golden_apps_join_shuffles_only_crm_side(stored_market, plan_of):
    golden_df = stored_market.golden_apps()
    assert shuffled_columns(plan_of(golden_df)) & {
        "crm_id",
        "contract_starts",
        "app_id",
    } == {"crm_id"}
    assert (
        collect_sorted_rows(golden_df, "crm_id", "contract_start_date")
        == [("1", "2020-10-01")] * 2
    )


def test_transform_by_key_is_exact_and_spreads_hot_key_across_partitions(spark):
    rows = [("big", n % 40) for n in range(80)] + [
        ("small", 1),
        ("small", 2),
        (None, 1),
    ]
    skewed_df = make_df(spark, "team STRING, day BIGINT", rows)

    def count_by_day(df):
        return df.groupBy("team", "day").count()

    counts_df = transform_by_key(
        skewed_df, ["team"], find_hot_keys(skewed_df, "team"), count_by_day
    )
    assert collect_sorted_rows(counts_df) == collect_sorted_rows(
        count_by_day(skewed_df)
    )
    team_partitions = set(
        counts_df.selectExpr("team", "spark_partition_id()").collect()
    )
    teams = [team for team, _ in team_partitions]
    assert teams.count("small") == 1 and teams.count("big") > 4


def test_call_list_shuffles_ranks_but_not_publisher_rollup(stored_market, plan_of):
    call_list_df = stored_market.call_list()
    assert shuffled_columns(plan_of(call_list_df)) & {"rank", "mmp_mix"} == {"rank"}
    assert collect_sorted_rows(call_list_df, "rank", "publisher_id", "crm_id") == [
        (1, "P", "1")
    ]


def test_totals_derivable_from_platforms_are_nullified_and_restored(spark):
    performance_rows = [
        ("both", "iOS", "1", None, "0.25"),
        ("both", "Android", "2", "5", "0.50"),
        ("none", "iOS"),
        ("web", "iOS", "1"),
        ("web", "Web", "4", "7"),
    ]
    staged_df = make_market(spark, app_performance=performance_rows).staged(
        "app_performance"
    )
    pivot_df = performance.pivot_by_platform(staged_df)
    nullified_df = performance.nullify_redundant_totals(pivot_df)
    assert collect_sorted_rows(nullified_df, *performance.MEASURES) == [
        (5, 7, None),
        *[(None, None, None)] * 2,
    ]
    restored_df = performance.restore_redundant_totals(nullified_df)
    assert (restored_df.dtypes, collect_sorted_rows(restored_df)) == (
        pivot_df.dtypes,
        collect_sorted_rows(pivot_df),
    )


def test_installs_are_grouped_by_app_in_one_shuffle(spark, plan_of):
    app_installs_df = make_market(
        spark, sdk_installs=[("a", HOME_VENDOR, "2020-10-01")] * 2
    ).app_installs
    assert plan_of(app_installs_df).count(") Exchange\n") == 1
    assert collect_sorted_rows(app_installs_df, "app_id", "installs.copies") == [
        ("a", [2])
    ]
