"""Exact deduplication with salted aggregation to handle skew, using only DataFrame operations."""

from pyspark.sql import DataFrame

from callsheet.functions.expressions import named_columns
from callsheet.llm.selection import Selection, with_document_struct
from callsheet.llm.words import collapse_whitespace
from callsheet.session import get_shuffle_partitions

_DIGEST = "sha2(content, 256)"

# A salt group's ids are collected into one array; this limit stops it growing with the table.
_PARTITIONS_PER_SALT = 16


def dedup_exact(docs: DataFrame, salts: int | None = None) -> Selection:
    """Deduplicate texts that are equal after collapsing whitespace, keeping the smallest id.

    Duplicates are aggregated in three stages: within each input partition, per digest and salt, and
    across the salt groups' winners. Each stage groups by both content and digest, so hash collisions
    cannot merge distinct texts. However frequent a text is, the last stage sees it once per salt.

    The report has `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every row. Null
    text is treated as empty, and null ids sort last. Identical rows are ordinary duplicates: each is
    counted and reported, and exactly one row per group is kept. Empty input gives empty output.
    Other columns pass through and may have any name. A text needs a few times its size in memory.

    Args:
        salts: Number of salt buckets per duplicate group. Defaults to the shuffle partition count.
            More are used if a bucket would otherwise span more than 16 input partitions.
    """
    texts = with_document_struct(docs, "doc_id", "text").select(
        "document", "doc_id", *named_columns(content=collapse_whitespace("text"))
    )
    report = _propagate_to_members(
        _merge_salt_groups(
            _build_salt_groups(texts, salts or get_shuffle_partitions(docs))
        )
    )
    return Selection(
        report.drop("document"), report.filter("kept").select("document.*")
    )


def _build_salt_groups(texts: DataFrame, salts: int) -> DataFrame:
    """Aggregate to one row per content and salt, with member ids sorted so the winner is first.

    All rows in a partition share a salt, so partial aggregation leaves one row per content.
    """
    member = "struct(doc_id IS NULL AS is_anonymous, doc_id)"
    salt_offset = f"spark_partition_id() DIV {salts * _PARTITIONS_PER_SALT} * {salts}"
    salt = f"int({salt_offset} + spark_partition_id() % {salts})"
    return (
        texts.select("*", *named_columns(text_sha256=_DIGEST, salt=salt))
        .groupBy("text_sha256", "salt", "content")
        .agg(
            *named_columns(
                copies="count(*)",
                winner="min(doc_id)",
                members=f"sort_array(collect_list({member}))",
                document=f"min_by(document, {member})",
            )
        )
    )


def _merge_salt_groups(salt_groups: DataFrame) -> DataFrame:
    """Explode members and rank the winners by id per content. Others stay salted, with null content."""
    members = salt_groups.selectExpr(
        "*", "posexplode(members.doc_id) AS (place, doc_id)"
    ).select(
        "doc_id",
        "text_sha256",
        "salt",
        "winner",
        *named_columns(
            content="IF(place = 0, content, NULL)",
            document="IF(place = 0, document, NULL)",
            candidate="IF(place = 0, winner, NULL)",
            copies="IF(place = 0, copies, NULL)",
            bypass="IF(place = 0, NULL, salt)",
        ),
    )
    rank_window = (
        "PARTITION BY text_sha256, bypass, content ORDER BY doc_id NULLS LAST, salt"
    )
    unbounded_window = (
        f"{rank_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    return members.select(
        "*",
        *named_columns(
            keep_id=f"min(candidate) OVER ({unbounded_window})",
            group_size=f"sum(copies) OVER ({unbounded_window})",
            kept=f"bypass IS NULL AND row_number() OVER ({rank_window}) = 1",
        ),
    )


def _propagate_to_members(members: DataFrame) -> DataFrame:
    """Propagate `keep_id` and `group_size` from each salt group's winner to its other members."""
    salt_window = "OVER (PARTITION BY text_sha256, salt, winner)"
    return members.select(
        "doc_id",
        *named_columns(
            keep_id=f"max(keep_id) {salt_window}",
            group_size=f"max(group_size) {salt_window}",
        ),
        "kept",
        "text_sha256",
        "document",
    )
