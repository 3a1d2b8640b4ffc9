"""Tests that ranking the call list avoids sorting its wide rows."""

from unittest.mock import Mock

from callsheet.operators import marts
from tests.builders import HOME_VENDOR, app, make_market, collect_sorted_rows


def test_ranking_input_has_only_id_and_measure_columns(spark, monkeypatch):
    monkeypatch.setattr(
        marts, "publisher_scores", scores_spy := Mock(wraps=marts.publisher_scores)
    )
    installs = [("a", HOME_VENDOR, "2020-10-01")]
    call_list_df = make_market(
        spark, app_identification=[app("a")], sdk_installs=installs
    ).call_list()
    assert scores_spy.call_args.args[0].columns == [
        "publisher_id",
        "downloads",
        "users",
        "revenue",
    ]
    assert collect_sorted_rows(call_list_df, "rank", "publisher_id", "signal") == [
        (1, "P", "home_sdk_renewal")
    ]
