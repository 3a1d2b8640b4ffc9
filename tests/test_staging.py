"""Tests for text cleaning, match key normalization and strict casting."""

import sys
import unicodedata
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from callsheet.functions.text import SPACE_SEPARATORS, clean_text
from callsheet.operators import staging
from tests.builders import account, make_df, collect_sorted_rows


def apply_operator(spark, operator, cases):
    input_df = make_df(spark, "value STRING", [(value,) for value in cases])
    return dict(operator(input_df, "value").collect())


def test_space_separators_match_unicode_zs_category():
    all_chars = (chr(code_point) for code_point in range(sys.maxunicode + 1))
    assert set(SPACE_SEPARATORS) == {
        char for char in all_chars if unicodedata.category(char) == "Zs"
    }


def test_trims_only_leading_and_trailing_spaces(spark):
    cases = {
        "plain": "plain",
        " a  b ": "a  b",
        "a ": "a",
        f"{SPACE_SEPARATORS}é{SPACE_SEPARATORS}": "é",
        "\ta\n": "\ta\n",
        SPACE_SEPARATORS: None,
        "": None,
        None: None,
    }
    cleaned = apply_operator(
        spark, lambda df, column: df.selectExpr(column, clean_text(column)), cases
    )
    assert cleaned == cases


def test_normalizes_domains(spark):
    cases = {
        " HTTPS://www.Acme.io/x?y=1 ": "acme.io",
        "acme.io:8080/x": "acme.io:8080",
        "m.acme.io#top": "m.acme.io",
        "www.www.acme.io": "www.acme.io",
        "MÜNCHEN.test": "münchen.test",
        "acme.io/a\nb": "acme.io",
        "www.com": None,
        "s3://bucket.test": None,
        "N/A": None,
        "http://": None,
        None: None,
    }
    assert apply_operator(spark, staging.normalize_domains, cases) == cases


def test_normalizes_company_names(spark):
    cases = {
        "Acme, Inc.": "acme",
        "Acme Corp Ltd": "acme corp",
        "Acme Holdings (Duplicate)": "acme holdings",
        "Ac(duplicate)me & Co": "acme co",
        "Café GmbH\n": "caf",
        "Zinc": "zinc",
        "Inc": "inc",
        "会社": "",
        "\t": "",
        "  ": None,
        None: None,
    }
    assert apply_operator(spark, staging.normalize_company_names, cases) == cases


def test_numeric_casts_are_exact(spark):
    raw_rows = [
        ("a", "iOS", " +007 ", str(-(2**63)), "1.005"),
        ("b", "", " ", None, "-1.005"),
    ]
    assert collect_sorted_rows(
        staging.stage_performance(make_df(spark, "app_performance", raw_rows))
    ) == [
        ("a", "iOS", 7, -(2**63), Decimal("1.01")),
        ("b", None, None, None, Decimal("-1.01")),
    ]


def test_preserves_raw_website(spark):
    raw_df = make_df(
        spark,
        "crm_accounts",
        [account("1", website=" A.test "), account("2", website="")],
    )
    assert collect_sorted_rows(staging.stage_accounts(raw_df), "website_raw") == [
        (" A.test ",),
        (None,),
    ]


# These values are intentionally invalid.
@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize(
    ("extract", "column", "value"),
    [
        ("app_performance", "downloads", "1e3"),
        ("app_performance", "downloads", "1.0"),
        ("app_performance", "users", str(2**63)),
        ("app_performance", "users", "5\n"),
        ("app_performance", "revenue", "1,200"),
        ("app_performance", "revenue", ".5"),
        ("app_performance", "revenue", "9999999999999999.995"),
        ("sdk_installs", "install_date", "2026-02-29"),
        ("sdk_installs", "install_date", "2026-09"),
        ("crm_accounts", "active_arr", "١٢"),
        ("crm_accounts", "last_activity_date", "2026-09-14T00:00"),
    ],
)
def test_invalid_cast_fails_job(spark, configure, ansi, extract, column, value):
    configure("spark.sql.ansi.enabled", ansi)
    with pytest.raises(SparkRuntimeException, match=f"{column} does not convert"):
        staging.STAGING_FUNCTIONS[extract](
            make_df(spark, extract, [{column: value}])
        ).collect()
