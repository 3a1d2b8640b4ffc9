"""Small random input tables, drawn from low-cardinality values to make rare collisions common.

Only the guarantees of the real inputs hold: unique keys are unique, and rows with the same message
id are exact duplicates. Anything else may be deliberately null, padded, duplicated, tied or
malformed.
"""

import random
from datetime import date, datetime, timedelta

from callsheet.sources.schemas import EXTRACT_COLUMNS
from tests.builders import HOME_VENDOR

VENDORS = [
    HOME_VENDOR,
    HOME_VENDOR,
    HOME_VENDOR,
    "Alpha",
    "Alpha",
    "Beta",
    "alpha",
    'Zé "q" \\ \t😀\x7f',
]
INSTALL_DATES = [
    *(
        "2020-02-29",
        "2022-09-14",
        "2023-10-01",
        "2023-10-02",
        "2024-02-29",
        "2024-12-13",
    ),
    *(
        "2024-12-14",
        "2025-03-31",
        "2025-08-31",
        "2025-09-14",
        "2025-09-15",
        "2025-11-01",
    ),
    *(
        "2026-02-28",
        "2026-04-01",
        "2026-05-16",
        "2026-05-17",
        "2026-07-01",
        "2026-08-31",
    ),
    *(
        "2026-09-10",
        "2026-09-14",
        "2026-09-15",
        "2026-10-02",
        "2026-10-03",
        "2062-01-01",
    ),
]
ACCOUNT_TYPES = [
    "Prospect",
    "Prospect",
    "Customer",
    "Customer",
    "Churned",
    "Partner",
    "customer",
]
EDGE_CASE_STRINGS = [
    'say "hi", twice',
    "line\nbreak",
    "carriage\r\nreturn",
    "back\\slash\\",
    "#1",
    "\t",
    "😀",
]
CSV_FIELDS = ["7", "7", "7", "", " 12 ", '"3"', "-4", "2026-02-28"]
INVALID_CSV_FIELDS = [
    "1e3",
    '"1,2"',
    "2026-02-30",
    "9" * 19,
    '"a""b"',
    'a"b',
    '"open',
    "x,y",
    "1.",
]


def generate_edge_case_tables(seed: int, publishers: int = 60) -> dict[str, list[dict]]:
    """Generate rows for all thirteen input tables."""
    return _TableGenerator(seed, publishers).tables()


class _TableGenerator(random.Random):
    def __init__(self, seed: int, publishers: int) -> None:
        super().__init__(seed)
        self.publishers = publishers
        self.app_ids = [f"A{i}" for i in range(3 * publishers)]
        self.crm_ids = [f"C{i}" for i in range(publishers + publishers // 2)]

    def tables(self) -> dict[str, list[dict]]:
        num_apps = len(self.app_ids)
        return {
            "app_identification": [self.app(app_id) for app_id in self.app_ids],
            "app_category": [
                {
                    "app_id": self.padded(app_id),
                    "app_category": self.dirty("Puzzle", "puzzle", "A, B"),
                }
                for app_id in [*self.app_ids[5:], "stranger"]
            ],
            "app_performance": self.with_copies(
                [self.performance() for _ in range(2 * num_apps)]
            ),
            "sdk_installs": self.with_copies(
                [self.install() for _ in range(2 * num_apps)]
            ),
            "crm_accounts": [
                self.account(self.padded(crm_id)) for crm_id in self.crm_ids
            ],
            "crm_sync_state": [
                {"crm_id": crm_id, "payload_hash": "0" * 64, "pushed_at": self.moment()}
                for crm_id in self.crm_ids[::2]
            ],
            "crm_sync_target": [
                {
                    "id": crm_id,
                    "notes": self.dirty(*EDGE_CASE_STRINGS),
                    "product_signal__c": "stale",
                }
                for crm_id in self.crm_ids
            ],
            "sdk_install_feed": self.with_copies(
                [self.report(i) for i in range(3 * num_apps)]
            ),
            "crm_account_changes": self.with_copies(
                [self.change(i) for i in range(num_apps)]
            ),
            "source_files": [self.file(i) for i in range(self.publishers)],
            "crm_deals": [self.deal(i) for i in range(num_apps)],
            "match_reviews": [self.review(i) for i in range(2 * num_apps)],
            "crm_account_archive": self.with_copies(
                [self.archived_change(i) for i in range(2 * num_apps)]
            ),
        }

    def padded(self, text: str) -> str:
        templates = ["{}"] * 8 + [" {} ", "\N{NO-BREAK SPACE}{}\N{IDEOGRAPHIC SPACE}"]
        return self.choice(templates).format(text)

    def dirty(self, *values: str) -> str | None:
        if self.random() < 0.08:
            return self.choice([None, "", " "])
        return self.padded(self.choice(values))

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows += self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows

    def company(self) -> int:
        """Return a random company id, skewed so that id 0 gets about a quarter of all rows."""
        return 0 if self.random() < 0.25 else self.randrange(self.publishers)

    def name(self, company: int) -> str | None:
        company = self.randrange(self.publishers) if self.random() < 0.05 else company
        templates = ["Firm {}"] * 6 + [
            "FIRM-{}, Inc.",
            "Firm {} (Duplicate)",
            "Firm {} Holdings",
            "会社",
        ]
        return self.dirty(*(template.format(company) for template in templates))

    def website(self, company: int) -> str | None:
        company = self.randrange(self.publishers) if self.random() < 0.05 else company
        templates = ["firm{}.test"] * 5 + [
            "HTTPS://www.Firm{}.test/?a=b",
            "fïrm{}.test",
            "f{}.example",
            "N/A",
        ]
        return self.dirty(*(template.format(company) for template in templates))

    def app_id(self) -> str | None:
        return self.dirty(*self.app_ids, *[self.app_ids[0]] * 20, "stranger")

    def moment(self) -> datetime:
        """Pick one of a few timestamps, some in the test time zone's 6 September DST gap."""
        month_day = self.choice([(9, 6), (9, 15), (9, 20), (9, 30), (10, 3)])
        return datetime(2026, *month_day) + timedelta(
            seconds=self.choice([0, 0, 0.25, 1.75, 1800, 3600])
        )

    def times(self) -> dict:
        updated_at = self.moment()
        delay = timedelta(seconds=self.choice([-0.5, 0, 5, 600, 600.5, 400_000]))
        return {"updated_at": updated_at, "received_at": updated_at + delay}

    def app(self, app_id: str) -> dict:
        company = self.company()
        return {
            "app_id": self.padded(app_id),
            "publisher_id": self.padded(f"P{company}"),
            "app_name": self.dirty(*EDGE_CASE_STRINGS),
            "publisher_name": self.name(company),
            "app_domain": self.dirty("WWW.App.test/x", "É.test"),
            "publisher_domain": self.website(company),
        }

    def performance(self) -> dict:
        return {
            "app_id": self.app_id(),
            "system": self.dirty(
                "iOS", "iOS", "Android", "Android", "ios", "Web", "Amazon"
            ),
            "downloads": self.dirty("0", "1", "+7", "100", "100", "700", "-100"),
            "users": self.dirty("0", "5", "0050", str(2**53 + 1)),
            "revenue": self.dirty("0", "1.005", "-1.005", "10", "10.00", "999.5"),
        }

    def install(self) -> dict:
        return {
            "app_id": self.app_id(),
            "mmp": self.dirty(*VENDORS),
            "install_date": self.dirty(*INSTALL_DATES),
        }

    def account(self, crm_id: str) -> dict:
        company = self.company()
        is_parent = self.random() < 0.25
        return {
            "crm_id": crm_id,
            "account_name": (
                f"Firm {company} Holdings LLC" if is_parent else self.name(company)
            ),
            "website": f"firms{company}.test" if is_parent else self.website(company),
            "type": self.dirty(*ACCOUNT_TYPES),
            "active_arr": self.dirty("0", "0", "-5", "100000", "100001"),
            "last_activity_date": self.dirty("1969-12-31", "2026-01-01", "2026-02-01"),
            "territory": self.dirty("North", "South", "north"),
            "account_owner": self.dirty("Rep One", "Rep Two", "Rep Three"),
        }

    def report(self, report_id: int) -> dict:
        return {
            **self.install(),
            "report_id": report_id,
            "publisher_id": self.dirty(f"P{self.company() % 12}"),
            "install_date": self.choice(
                [None, *map(date.fromisoformat, INSTALL_DATES)]
            ),
            **self.times(),
        }

    def change(self, change_id: int) -> dict:
        candidate_ids = [*self.crm_ids[: self.publishers // 2], *["C0"] * 8, "new", " "]
        crm_id = self.padded(self.choice(candidate_ids))
        kind = self.choice(["upsert"] * 4 + ["merge"] * 4 + ["delete", "UPSERT"])
        return {
            **(self.account(crm_id) if kind == "upsert" else {"crm_id": crm_id}),
            "change_id": change_id,
            "change_kind": kind,
            "merged_into": self.dirty(*candidate_ids) if kind == "merge" else None,
            **self.times(),
        }

    def archived_change(self, change_id: int) -> dict:
        """Generate a change at or just before a month boundary, or at a live feed timestamp."""
        month_boundary = datetime(2026, self.randint(1, 9), 1) - timedelta(
            seconds=self.randrange(2)
        )
        updated_at = self.choice(
            [month_boundary, month_boundary, datetime(2025, 9, 30), self.moment()]
        )
        change = self.change(change_id)
        upsert = {**self.account(change["crm_id"]), "change_kind": "upsert"}
        return {**change, **self.choice([{}, upsert]), "updated_at": updated_at}

    def file(self, file_id: int) -> dict:
        source = self.choice(
            [*EXTRACT_COLUMNS, *["app_performance"] * 4, "App_Category"]
        )
        header = [
            *EXTRACT_COLUMNS[source.lower()],
            self.choice(["extra", "APP_ID", '"a,b"']),
        ]
        self.shuffle(header)
        values = (
            CSV_FIELDS[:-1]
            if self.random() < 0.6
            else CSV_FIELDS * 3 + INVALID_CSV_FIELDS
        )
        lines = [header[self.random() < 0.1 :]]
        lines += [
            self.choices(values, k=len(header) * (self.random() > 0.1))
            for _ in range(self.randrange(6))
        ]
        line_end = self.choice(["\n", "\r\n"])
        text = line_end.join(map(",".join, lines)) + self.choice(["", line_end])
        return {
            "file_id": file_id,
            "source_name": source,
            "delivered_at": self.moment(),
            "csv_text": self.choice(
                [text] * 12 + ["\N{BYTE ORDER MARK}" + text] * 3 + ["", None]
            ),
        }

    def deal(self, deal_id: int) -> dict:
        opened_date = date(2025, 10, 1) + timedelta(self.randrange(400))
        return {
            "deal_id": deal_id,
            "publisher_id": self.dirty(*[f"P{self.company()}"] * 9, "stranger"),
            "opened_date": opened_date,
            "closed_date": self.choice(
                [None, opened_date + timedelta(30), opened_date + timedelta(30)]
            ),
            "outcome": self.choice(["Won", "Won", "Lost", "Lost", "won", None]),
            "amount": self.choice([None, 10, 500]),
        }

    def review(self, review_id: int) -> dict:
        return {
            "review_id": review_id,
            "crm_id": self.padded(self.choice([*self.crm_ids, "stranger"])),
            "publisher_id": self.padded(f"P{self.company()}"),
            "is_same_company": self.choice([True, True, False, None]),
            "reviewed_at": datetime(2026, self.choice([3, 3, 7, 8]), 1),
        }
