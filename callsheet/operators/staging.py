"""Stage raw text as trimmed, typed columns with match keys. No rows are dropped or merged.

Blank text becomes null. A number or date that cannot be parsed fails any job that uses it,
so an upstream format change stops the build instead of silently producing nulls.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from callsheet.functions.expressions import named_columns
from callsheet.functions.text import clean_text, company_name_key, domain_key
from callsheet.operators.frames import with_pushdown_barrier
from callsheet.sources.schemas import COLUMN_FORMATS

# An install is included in an app's history only if all three key columns are non-null.
INSTALL_KEY = ("app_id", "mmp", "install_date")
IS_COMPLETE_INSTALL = (
    "(app_id IS NOT NULL AND mmp IS NOT NULL AND install_date IS NOT NULL)"
)


def stage_apps(raw: DataFrame) -> DataFrame:
    """Stage one row per app, with its publisher's domain and name match keys."""
    return raw.selectExpr(
        *_clean_text_exprs("app_id", "publisher_id", "app_name", "publisher_name"),
        f"lower({clean_text('app_domain')}) AS app_domain",
        f"{domain_key('publisher_domain')} AS publisher_domain",
        f"{company_name_key('publisher_name')} AS publisher_name_key",
    )


def stage_categories(raw: DataFrame) -> DataFrame:
    """Stage one row per app, with its store category."""
    return raw.selectExpr(*_clean_text_exprs("app_id", "app_category"))


def stage_performance(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Stage downloads, users and revenue per app and platform; columns in `keep` pass through."""
    clean_exprs = _clean_text_exprs("app_id", "system", "downloads", "users", "revenue")
    return _cast_columns(raw.selectExpr(*clean_exprs, *keep))


def stage_installs(raw: DataFrame) -> DataFrame:
    """Stage one row per install, dropping the source's denormalized vendor-wide total."""
    return with_pushdown_barrier(
        _cast_columns(
            raw.selectExpr(*_clean_text_exprs("app_id", "mmp", "install_date"))
        )
    )


def stage_accounts(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Stage one row per CRM record, with both match keys; columns in `keep` pass through."""
    return _cast_columns(
        raw.selectExpr(
            *_clean_text_exprs("crm_id", "account_name"),
            "nullif(website, '') AS website_raw",
            f"{domain_key('website')} AS company_domain",
            f"{company_name_key('account_name')} AS account_name_key",
            f"{clean_text('type')} AS account_type",
            *_clean_text_exprs(
                "active_arr", "last_activity_date", "territory", "account_owner"
            ),
            *keep,
        )
    )


def stage_reports(feed: DataFrame) -> DataFrame:
    """Stage install reports from the scanner feed, trimming the ids and vendor."""
    return feed.selectExpr(
        "report_id",
        *_clean_text_exprs("app_id", "publisher_id", "mmp"),
        "install_date",
        "updated_at",
        "received_at",
    )


def stage_deals(deals: DataFrame) -> DataFrame:
    """Stage deals with a trimmed publisher id and a `won` flag, which is null for open deals."""
    return deals.select(
        "deal_id",
        *named_columns(
            publisher_id=clean_text("publisher_id"),
            won="CASE outcome WHEN 'Won' THEN true WHEN 'Lost' THEN false END",
        ),
        "opened_date",
        "closed_date",
        "amount",
    )


def stage_reviews(reviews: DataFrame) -> DataFrame:
    """Stage manual reviews of account-to-publisher matches, trimming the ids."""
    return reviews.selectExpr(
        "review_id",
        *_clean_text_exprs("crm_id", "publisher_id"),
        "is_same_company",
        "reviewed_at",
    )


# Staging function for each of the five extracts.
STAGING_FUNCTIONS = {
    "app_identification": stage_apps,
    "app_category": stage_categories,
    "app_performance": stage_performance,
    "sdk_installs": stage_installs,
    "crm_accounts": stage_accounts,
}


def normalize_domains(
    rows: DataFrame, column: str, out: str = "domain_key"
) -> DataFrame:
    """Add a normalized domain key derived from a website column."""
    return rows.select("*", *named_columns(**{out: domain_key(column)}))


def normalize_company_names(
    rows: DataFrame, column: str, out: str = "name_key"
) -> DataFrame:
    """Add a normalized name key derived from a company name column."""
    return rows.select("*", *named_columns(**{out: company_name_key(column)}))


def _clean_text_exprs(*columns: str) -> list[str]:
    return [f"{clean_text(column)} AS {column}" for column in columns]


def _cast_columns(cleaned: DataFrame) -> DataFrame:
    return cleaned.selectExpr(
        *(
            (
                f"{COLUMN_FORMATS[name].convert(name)} AS {name}"
                if name in COLUMN_FORMATS
                else name
            )
            for name in cleaned.columns
        )
    )
