"""Explicit schemas for all inputs. Schemas are never inferred from source data."""

from callsheet.functions.conversions import ISO_DATE, MONEY, WHOLE_NUMBER

# Required columns of each of the five extracts. All arrive as strings; other columns are ignored.
EXTRACT_COLUMNS = {
    "app_identification": (
        "app_id",
        "publisher_id",
        "app_name",
        "publisher_name",
        "app_domain",
        "publisher_domain",
    ),
    "app_category": ("app_id", "app_category"),
    "app_performance": ("app_id", "system", "downloads", "users", "revenue"),
    "sdk_installs": ("app_id", "mmp", "install_date"),
    "crm_accounts": (
        "crm_id",
        "account_name",
        "website",
        "type",
        "active_arr",
        "last_activity_date",
        "territory",
        "account_owner",
    ),
}

# Expected formats of the numeric and date extract columns.
COLUMN_FORMATS = {
    "downloads": WHOLE_NUMBER,
    "users": WHOLE_NUMBER,
    "revenue": MONEY,
    "install_date": ISO_DATE,
    "active_arr": WHOLE_NUMBER,
    "last_activity_date": ISO_DATE,
}

_ACCOUNT_CHANGE = """
    change_id BIGINT, crm_id STRING, change_kind STRING, merged_into STRING,
    account_name STRING, website STRING, type STRING, active_arr STRING,
    last_activity_date STRING, territory STRING, account_owner STRING,
    updated_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ
"""

TABLE_SCHEMAS = {
    **{
        extract: ", ".join(f"{column} STRING" for column in columns)
        for extract, columns in EXTRACT_COLUMNS.items()
    },
    "crm_sync_state": "crm_id STRING, payload_hash STRING, pushed_at TIMESTAMP_NTZ",
    "crm_sync_target": """
        id STRING, account_owner STRING, sales_stage STRING, notes STRING,
        product_signal__c STRING, product_sales_motion__c STRING,
        product_crm_sdk_mismatch__c STRING, product_priority_rank__c BIGINT,
        product_current_mmps__c STRING, product_main_mmp__c STRING,
        product_next_renewal_date__c DATE, product_last_mmp_switch_date__c DATE,
        product_app_count__c BIGINT, product_home_app_count__c BIGINT
    """,
    "sdk_install_feed": """
        report_id BIGINT, app_id STRING, publisher_id STRING, mmp STRING, install_date DATE,
        updated_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ
    """,
    "crm_account_changes": _ACCOUNT_CHANGE,
    "crm_account_archive": _ACCOUNT_CHANGE,
    "source_files": """
        file_id BIGINT, source_name STRING, delivered_at TIMESTAMP_NTZ, csv_text STRING
    """,
    "crm_deals": """
        deal_id BIGINT, publisher_id STRING, opened_date DATE, closed_date DATE,
        outcome STRING, amount BIGINT
    """,
    "match_reviews": """
        review_id BIGINT, crm_id STRING, publisher_id STRING, is_same_company BOOLEAN,
        reviewed_at TIMESTAMP_NTZ
    """,
}
