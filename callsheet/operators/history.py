"""Install history: each app's current vendor, previous vendors and time on each.

There are no uninstall events. An app's current vendor is the one it installed most recently. For
installs on the same day, the vendor whose name sorts first is treated as the most recent.
"""

from datetime import date

from pyspark.sql import DataFrame

from callsheet.functions.dates import OPEN_END_DATE
from callsheet.functions.expressions import sql_literal, named_columns
from callsheet.functions.text import ordered_string_agg, repeat_with_separator
from callsheet.operators.staging import IS_COMPLETE_INSTALL
from callsheet.params import Params

_LATEST_FIRST_WINDOW = "OVER (PARTITION BY app_id ORDER BY install_date DESC, mmp)"
_COPIES_PER_TASK = 10_000


def build_install_timeline(installs: DataFrame, as_of: date | None) -> DataFrame:
    """Build each app's timeline with one row per distinct install, up to `as_of` if given.

    Duplicate rows are counted into `copies` before sorting, so an app's window partition holds at
    most one row per vendor and day. `recency_rank` and the `previous_` columns describe the newest
    copy, `replaced_mmp` is the vendor before the oldest copy, and `span_end` is the date of the
    app's next install.
    """
    valid_installs = installs.filter(IS_COMPLETE_INSTALL)
    if as_of is not None:
        valid_installs = valid_installs.filter(f"install_date <= {sql_literal(as_of)}")
    deduplicated = valid_installs.groupBy("app_id", "mmp", "install_date").agg(
        *named_columns(copies="count(*)")
    )
    return deduplicated.select(
        "*",
        *named_columns(
            recency_rank=f"sum(copies) {_LATEST_FIRST_WINDOW} - copies + 1",
            span_end=f"coalesce(lag(install_date) {_LATEST_FIRST_WINDOW}, {OPEN_END_DATE})",
            previous_mmp=f"IF(copies > 1, mmp, lead(mmp) {_LATEST_FIRST_WINDOW})",
            previous_date=f"IF(copies > 1, install_date, lead(install_date) {_LATEST_FIRST_WINDOW})",
            replaced_mmp=f"lead(mmp) {_LATEST_FIRST_WINDOW}",
            mmp_count="sum(copies) OVER (PARTITION BY app_id)",
        ),
    )


def explode_duplicates(timeline: DataFrame) -> DataFrame:
    """Explode a timeline to one row per source row; older copies get zero-length spans.

    Heavily duplicated installs are split into chunks and exploded across tasks to avoid skew.
    """
    chunks = timeline.selectExpr(
        "*", f"explode(sequence(0, copies - 1, {_COPIES_PER_TASK})) AS first_copy"
    ).repartition("app_id", "recency_rank", "first_copy")
    last_copy = f"least(first_copy + {_COPIES_PER_TASK}, copies) - 1"
    exploded = chunks.selectExpr(
        "*", f"explode(sequence(first_copy, {last_copy})) AS copy_no"
    )
    per_copy_columns = (
        "recency_rank",
        "span_end",
        "previous_mmp",
        "previous_date",
        "replaced_mmp",
    )
    return exploded.select(
        *timeline.drop("copies", *per_copy_columns).columns,
        *named_columns(
            recency_rank="recency_rank + copy_no",
            span_end="IF(copy_no = 0, span_end, install_date)",
        ),
    )


def build_install_spans(
    timeline: DataFrame, apps: DataFrame | None = None
) -> DataFrame:
    """Convert the timeline of known apps to vendor spans, each with the app's publisher.

    Omit `apps` if the timeline is already limited to known apps and includes `publisher_id`.
    """
    if apps is not None:
        timeline = timeline.join(apps.select("app_id", "publisher_id"), "app_id")
    return timeline.selectExpr("*", "install_date AS span_start")


def app_installs(timeline: DataFrame) -> DataFrame:
    """Collect each app's `installs` into an array, newest first, at most one per vendor and day.

    This is the most compact representation of an app's history for shuffling.
    """
    install_struct = "struct(-unix_date(install_date) AS age, mmp, copies)"
    return timeline.groupBy("app_id").agg(
        *named_columns(installs=f"sort_array(collect_list({install_struct}))")
    )


def filter_installs_as_of(apps: DataFrame, as_of: date) -> DataFrame:
    """Filter `installs` to those on or before `as_of`, setting the array to null if none remain."""
    cutoff_age = f"-unix_date({sql_literal(as_of)})"
    filtered_installs = f"filter(installs, seen -> seen.age >= {cutoff_age})"
    installs_expr = f"IF(element_at(installs, -1).age >= {cutoff_age}, {filtered_installs}, NULL) AS installs"
    return apps.selectExpr(*apps.drop("installs").columns, installs_expr)


def explode_installs(apps: DataFrame) -> DataFrame:
    """Explode `installs` to one row per element, with its `span_end` and `recency_rank`."""
    install_struct = f"""struct(
        install.mmp AS mmp,
        {_install_date("install")} AS install_date,
        install.copies AS copies,
        place + 1L AS recency_rank,
        coalesce({_install_date("get(installs, place - 1)")}, {OPEN_END_DATE}) AS span_end
    )"""
    explode_expr = f"inline(transform(installs, (install, place) -> {install_struct}))"
    return apps.selectExpr("app_id", "publisher_id", explode_expr)


def app_switches(timeline: DataFrame, params: Params) -> DataFrame:
    """Aggregate the timeline to one row per app: current and previous vendor, history, last switch.

    Every install after an app's first counts as a switch, even if the vendor is the same.
    """
    history_entry = repeat_with_separator(
        "concat(mmp, ' ', string(install_date))", "copies", " → "
    )
    install_struct = "struct(mmp, install_date, previous_mmp, previous_date)"
    app_summary = timeline.groupBy("app_id").agg(
        *named_columns(
            latest=f"max(IF(recency_rank = 1, {install_struct}, NULL))",
            mmp_count="sum(copies)",
            mmp_history=ordered_string_agg(history_entry, "-recency_rank", " → "),
        )
    )
    switch_date = "IF(mmp_count > 1, latest.install_date, NULL)"
    days_since_switch = (
        f"bigint(datediff({sql_literal(params.as_of_date)}, {switch_date}))"
    )
    return app_summary.selectExpr(
        "app_id",
        "latest.mmp AS current_mmp",
        "latest.install_date AS current_mmp_install_date",
        f"latest.mmp = {sql_literal(params.home_vendor)} AS is_on_home",
        "latest.previous_mmp AS previous_mmp",
        "latest.previous_date AS previous_mmp_install_date",
        "mmp_count",
        "mmp_history",
        "mmp_count > 1 AS has_switched_mmp",
        f"{switch_date} AS switch_date",
        f"{days_since_switch} AS days_since_switch",
        f"({days_since_switch} <= {params.recent_switch_days}) IS TRUE AS is_recent_switch",
    )


def with_switches(apps: DataFrame, params: Params) -> DataFrame:
    """Replace `installs` with the `app_switches` columns, which are null for apps with no installs."""
    history_entry = repeat_with_separator(
        f"concat(seen.mmp, ' ', string({_install_date('seen')}))", "seen.copies", " → "
    )
    latest = "installs[0]"
    previous = f"get(installs, IF({latest}.copies > 1, 0, 1))"
    has_switched = f"({latest}.copies > 1 OR array_size(installs) > 1)"
    switch_date = f"IF({has_switched}, {_install_date(latest)}, NULL)"
    days_since_switch = (
        f"bigint(datediff({sql_literal(params.as_of_date)}, {switch_date}))"
    )
    return apps.selectExpr(
        *apps.drop("installs").columns,
        f"{latest}.mmp AS current_mmp",
        f"{_install_date(latest)} AS current_mmp_install_date",
        f"{latest}.mmp = {sql_literal(params.home_vendor)} AS is_on_home",
        f"{previous}.mmp AS previous_mmp",
        f"{_install_date(previous)} AS previous_mmp_install_date",
        "aggregate(installs, 0L, (total, seen) -> total + seen.copies) AS mmp_count",
        f"array_join(reverse(transform(installs, seen -> {history_entry})), ' → ') AS mmp_history",
        f"{has_switched} AS has_switched_mmp",
        f"{switch_date} AS switch_date",
        f"{days_since_switch} AS days_since_switch",
        f"{has_switched} AND {days_since_switch} <= {params.recent_switch_days} AS is_recent_switch",
    )


def _install_date(install_expr: str) -> str:
    return f"date_from_unix_date(-{install_expr}.age)"
