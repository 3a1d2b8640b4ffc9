"""Derive each publisher's sales signal, sales motion and CRM/SDK mismatch flag.

Running the home vendor's SDK does not make a publisher a customer. The *signal* therefore comes
from installs alone and the *sales motion* from the CRM alone; the *mismatch* compares them.
"""

from pyspark.sql import DataFrame

from callsheet.functions.expressions import first_match, named_columns

# Sales signals, highest priority first, as conditions on the publisher rollup.
SIGNAL_RULES = {
    "left_home_sdk": "apps_left_home_sdk > 0",
    "competitor_renewal": "competitor_apps_renewing > 0",
    "switched_to_competitor": "apps_switched_to_competitor > 0",
    "adopted_home_sdk": "apps_adopted_home_sdk > 0 AND home_app_count < app_count",
    "home_sdk_renewal": "home_apps_renewing > 0",
}
SIGNAL_EXPR = first_match(SIGNAL_RULES)

# Sales motion for each account type with an established relationship.
MOTION_BY_ACCOUNT_TYPE = {
    "Customer": "existing_customer",
    "Churned": "win_back",
    "Partner": "partner",
}

# Whether a publisher has an app on the home vendor; null if none of its apps has an install.
IS_ON_HOME_VENDOR = "IF(current_mmp_count = 0, NULL, home_app_count > 0)"

MISMATCH_FLAGS = (
    "customer_without_home_sdk",
    "prospect_left_home_sdk",
    "prospect_on_home_sdk",
    "churned_on_home_sdk",
)


def sales_motion(has_only_possible_account: str) -> str:
    """Build a SQL expression that maps `account_type` to a sales motion."""
    rules = {
        motion: f"account_type = '{account_type}'"
        for account_type, motion in MOTION_BY_ACCOUNT_TYPE.items()
    }
    return first_match(
        {
            **rules,
            "verify_crm_account": has_only_possible_account,
            "new_business": "true",
        }
    )


def mismatch_flag_expr(crm_type: str, is_on_home: str, ever_left_home: str) -> str:
    """Build a SQL expression for the mismatch between CRM status and SDK usage, null if none.

    `is_on_home` must be null for a publisher without installs, since its SDK usage is unknown.
    Leaving the home vendor takes precedence over still using it, as reps need to know that first.
    """
    conditions = (
        f"{crm_type} = 'Customer' AND NOT {is_on_home}",
        f"{crm_type} = 'Prospect' AND {ever_left_home}",
        f"{crm_type} = 'Prospect' AND {is_on_home}",
        f"{crm_type} = 'Churned' AND {is_on_home}",
    )
    return first_match(dict(zip(MISMATCH_FLAGS, conditions, strict=True)))


def with_signal(rollup: DataFrame) -> DataFrame:
    """Add each publisher's signal (null if no rule matches) and its switch and renewal flags."""
    return rollup.select(
        "*",
        *named_columns(
            signal=SIGNAL_EXPR,
            is_recent_switcher="apps_switched_recently > 0",
            is_approaching_renewal="apps_renewing_in_window > 0",
        ),
    )


def with_crm_status(rollup: DataFrame, crm: DataFrame) -> DataFrame:
    """Add each publisher's CRM columns, sales motion and mismatch flag."""
    crm_type = "coalesce(account_type, possible_account_type)"
    return rollup.join(crm, "publisher_id", "left").select(
        "*",
        *named_columns(
            crm_type=crm_type,
            sales_motion=sales_motion("possible_crm_id IS NOT NULL"),
            crm_sdk_mismatch=mismatch_flag_expr(
                crm_type, IS_ON_HOME_VENDOR, "ever_left_home"
            ),
        ),
    )
