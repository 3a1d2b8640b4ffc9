"""Small, valid synthetic extracts for a build that passes all 36 data quality checks."""

import csv
from pathlib import Path

from callsheet.sources.schemas import EXTRACT_COLUMNS
from tests.builders import HOME_VENDOR

CLEAN_SOURCES = {
    "app_identification": [
        ("a2", "P1", 'Chess, "the" game ♞', "Acme", "chess.test", "acme.test"),
        ("a1", "P1", "Two\nlines", "Acme", "lines.test", "acme.test"),
        ("b1", "P2", "Maps", "Bolt", "maps.test", "bolt.test"),
        ("a0", "P3", "Notes", "Core", "notes.test", "core.test"),
    ],
    "app_category": [("a1", "Tools"), ("a2", "Games"), ("b1", "Travel")],
    "app_performance": [
        ("a1", "iOS", "100", "50", "10.50"),
        ("a1", "Android", "200", "70", "5"),
        ("a2", "iOS", "10", "5", "1"),
        ("b1", "iOS", "900", "800", "99"),
        ("a0", "Android", "1", "1", "0"),
    ],
    "sdk_installs": [
        ("a1", "Alpha", "2023-10-01"),
        ("a2", "Alpha", "2023-11-01"),
        ("b1", HOME_VENDOR, "2022-01-01"),
        ("b1", "Beta", "2026-08-01"),
        ("a0", HOME_VENDOR, "2024-10-15"),
    ],
    "crm_accounts": [
        (
            "001",
            "Acme Inc",
            "www.acme.test",
            "Customer",
            "5000",
            "2026-09-01",
            "North",
            "Rep One",
        ),
        ("002", "Bolt", "N/A", "Prospect", "0", "2026-08-01", "South", ""),
        (
            "003",
            "Core Holdings",
            "parent.test",
            "Partner",
            "0",
            "2026-07-01",
            "South",
            "Rep Two",
        ),
    ],
}


def write_sources(output_dir: Path, **extra_rows: list[tuple]) -> str:
    """Write the clean extracts as CSV files, appending any extra rows given per extract."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for extract, rows in CLEAN_SOURCES.items():
        with (output_dir / f"{extract}.csv").open(
            "w", newline="", encoding="utf-8"
        ) as file:
            csv.writer(file).writerows(
                [EXTRACT_COLUMNS[extract], *rows, *extra_rows.get(extract, [])]
            )
    return str(output_dir)
