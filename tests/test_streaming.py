"""Tests that streaming jobs produce the same tables regardless of arrival order or restarts."""

import random
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from callsheet import Market
from callsheet.params import FOLLOW_UP_DATE
from callsheet.sources.files import Location
from callsheet.sources.inputs import stream_table
from callsheet.sources.scratch import new_scratch_path
from callsheet.sql_definitions import load_sql_definition
from callsheet.streaming.accounts import AccountLinks
from callsheet.streaming.feed import FeedHealth, InstallIngest
from callsheet.streaming.files import PerformanceFileIngest
from callsheet.streaming.vendors import CurrentVendor, HomeLossAlerts, RolloutWaves
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import append_input_file, collect_sorted_rows
from tests.comparison import assert_same_rows, run_sql

FEED = "sdk_install_feed"

# Job name -> (input table, job class, function returning extra constructor args from the Market).
JOBS = {
    "stream_install_ingest": (FEED, InstallIngest, lambda market: ()),
    "stream_feed_health": (FEED, FeedHealth, lambda market: ()),
    "stream_rollout_waves": (FEED, RolloutWaves, lambda market: ()),
    "stream_home_loss_alerts": (FEED, HomeLossAlerts, lambda market: (market,)),
    "stream_current_vendor": (
        FEED,
        CurrentVendor,
        lambda market: (market.staged("sdk_installs"), FOLLOW_UP_DATE),
    ),
    "stream_account_links": (
        "crm_account_changes",
        AccountLinks,
        lambda market: (market,),
    ),
    "stream_performance_files": (
        "source_files",
        PerformanceFileIngest,
        lambda market: (),
    ),
}


def inject_write_failure(job, fail_after_write):
    """Patch the job to fail immediately before or after its next output write."""
    original_append = job.table.append

    def failing_append(*args):
        if fail_after_write:
            original_append(*args)
        raise OSError("made-up crash")

    job.table.append = failing_append
    return job


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_input_with_failures_and_restarts(spark, awkward, tmp_path, name):
    table, job_class, get_extra_args = JOBS[name]
    rows = generate_edge_case_tables(seed=1)[table]
    random.Random(2).shuffle(rows)

    def create_job():
        return job_class(
            spark,
            str(tmp_path / "job"),
            *get_extra_args(Market.from_parquet(spark, awkward)),
        )

    def stream_one_file_per_batch():
        return stream_table(spark, str(tmp_path), table, bytes_per_batch=1)

    append_input_file(tmp_path, table, rows[0::3])
    create_job().catch_up(stream_one_file_per_batch())
    append_input_file(tmp_path, table, rows[1::3])
    for fail_after_write in (False, True):
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            inject_write_failure(create_job(), fail_after_write).catch_up(
                stream_one_file_per_batch()
            )
    append_input_file(tmp_path, table, [])
    append_input_file(tmp_path, table, rows[2::3])
    job = create_job()
    scratch_dir = Location(spark, new_scratch_path(spark, "any").rpartition("/")[0])
    scratch_tables_before = set(scratch_dir.names(r"table-\w+"))
    result_df = job.catch_up(stream_one_file_per_batch())
    assert set(scratch_dir.names(r"table-\w+")) == scratch_tables_before

    columns, expected = run_sql(load_sql_definition(name), awkward)
    assert expected
    assert_same_rows(result_df.select(*dict(columns)).collect(), expected)


def test_late_event_merges_two_rollout_waves(spark, tmp_path):
    def make_event(event_id, install_date):
        return (
            event_id,
            f"app{event_id}",
            "P",
            "Alpha",
            install_date,
            datetime(2026, 9, 1),
            datetime(2026, 9, 1),
        )

    def ingest_and_collect_waves(events):
        append_input_file(tmp_path, FEED, events)
        job = RolloutWaves(spark, str(tmp_path / "job"))
        return collect_sorted_rows(
            job.catch_up(stream_table(spark, str(tmp_path), FEED)), "wave_start", "apps"
        )

    install_dates = [
        date(2026, 1, 1),
        date(2026, 2, 15),
        date(2026, 4, 2),
        date(2026, 4, 2),
    ]
    assert ingest_and_collect_waves(
        [make_event(*args) for args in enumerate(install_dates)]
    ) == [
        ("2026-01-01", 2),
        ("2026-04-02", 2),
    ]
    assert ingest_and_collect_waves([make_event(9, date(2026, 3, 1))]) == [
        ("2026-01-01", 5)
    ]


def test_invalid_value_quarantines_entire_file(spark, tmp_path):
    header = "app_id,system,downloads,users,revenue"
    # The last line of the second file is intentionally invalid.
    files = [f"{header}\na,iOS,1,1,1", f"{header}\na,iOS,2,2,2\nb,iOS,many,2,2"]
    append_input_file(
        tmp_path,
        "source_files",
        [
            (i, "app_performance", datetime(2026, 9, i), text)
            for i, text in enumerate(files, 1)
        ],
    )
    job = PerformanceFileIngest(spark, str(tmp_path / "job"))
    performance_df = job.catch_up(stream_table(spark, str(tmp_path), "source_files"))
    assert collect_sorted_rows(performance_df, "app_id", "downloads") == [("a", 1)]
    assert collect_sorted_rows(
        job.rejected.read(), "file_id", "status", "csv_text"
    ) == [
        (2, "bad_value", files[1]),
    ]
    assert collect_sorted_rows(job.faults.read(), "line_no", "column_name") == [
        (3, "downloads")
    ]
