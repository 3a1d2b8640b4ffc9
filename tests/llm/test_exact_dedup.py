"""Test exact deduplication against a pure-Python reference."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from callsheet.llm import exact_dedup
from callsheet.llm.exact_dedup import dedup_exact
from tests.builders import collect_sorted_rows
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, assert_columns_preserved, documents, prose

LONG_TEXT = prose(random.Random(0), 100_000)
ROWS = [
    *EDGE_CASE_ROWS,
    *((doc_id, f"hot{' ' * (doc_id % 3 + 1)}text\n") for doc_id in range(60, 0, -1)),
    (70, "hot text"),
    (71, "Hot text "),
    (None, "hot text "),
    (80, LONG_TEXT),
    (81, LONG_TEXT.replace(". ", ".\r\n")),
    (82, LONG_TEXT + "!"),
]


def reference_exact_dedup(rows):
    ids_by_content = defaultdict(list)
    for doc_id, text in rows:
        ids_by_content[re.sub(rb"\s+", b" ", (text or "").encode())].append(doc_id)
    for content, ids in ids_by_content.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                content
            ).hexdigest()


@pytest.mark.parametrize(
    ("partitions", "salts"), [(1, None), (7, 3), (7, None), (40, 1)]
)
def test_report_is_independent_of_partitioning_and_salting(spark, partitions, salts):
    report_df = dedup_exact(documents(spark, ROWS, partitions), salts).report
    assert_same_rows(collect_sorted_rows(report_df), list(reference_exact_dedup(ROWS)))


def test_salt_group_size_stays_bounded_as_table_grows(spark):
    def get_max_group_size(partitions):
        duplicates_df = spark.range(
            10 * partitions, numPartitions=partitions
        ).selectExpr("id AS doc_id", "struct(id) AS document", "'hot' AS content")
        return (
            exact_dedup._build_salt_groups(duplicates_df, salts=2)
            .selectExpr("max(size(members))")
            .first()[0]
        )

    assert [get_max_group_size(partitions) for partitions in (8, 32, 150)] == [
        40,
        160,
        160,
    ]


def test_keeps_one_unmodified_row_per_text(spark):
    docs_df = documents(spark, ROWS)
    deduped_df = dedup_exact(docs_df).documents
    assert_columns_preserved(deduped_df, docs_df)
    deduped_rows = collect_sorted_rows(deduped_df, "doc_id", "text")
    assert set(deduped_rows) <= set(ROWS)
    assert_same_rows(
        [row[:1] for row in deduped_rows],
        [row[:1] for row in reference_exact_dedup(ROWS) if row[3]],
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_DIGEST", "string(length(content) % 2)")
    rows = [(doc_id, f"text {doc_id % 7}") for doc_id in range(40)]
    report_df = dedup_exact(documents(spark, rows, 5)).report.drop("text_sha256")
    assert_same_rows(
        collect_sorted_rows(report_df), [row[:4] for row in reference_exact_dedup(rows)]
    )


def test_query_plans_have_no_python_udfs(spark, capsys):
    for result_df in dedup_exact(documents(spark, ROWS[:3])):
        result_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_empty_input_returns_no_rows(spark):
    assert [result_df.count() for result_df in dedup_exact(documents(spark, []))] == [
        0,
        0,
    ]
