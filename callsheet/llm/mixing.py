"""Mixing sources to target weights by Pareto order sampling (Rosén, 1997).

If a source's target is 1.6 times its size, every document gets one guaranteed copy, and a sample
covering 60% of its words gets a second. The sample is stratified into size bands that each span a
factor of two. This preserves the source's length distribution and makes a fixed document count
yield a nearly fixed word count. Within a band, inclusion odds are proportional to size. Documents
are ranked by random odds divided by inclusion odds, and the lowest ranks fill the band's quota.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from callsheet.functions.expressions import sql_literal, named_columns
from callsheet.llm.selection import Selection, uniform_draw, with_document_struct
from callsheet.llm.words import word_count
from callsheet.operators.ordering import with_row_number
from callsheet.operators.skew import find_hot_keys, salted_join
from callsheet.sources.scratch import store

# `origin` wraps the source in a struct to make it a null-safe join key.
_STRATUM_KEYS = ["origin", "band"]

# Random odds divided by inclusion odds: zero if the whole band is sampled, null if its quota is 0.
_PARETO_RANK = """
    draw / (1 - draw) * try_divide((documents - quota) * (words / documents), quota * double(size))
"""


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    volume: float = 1.0,
    max_epochs: int = 4,
    seed: int = 0,
) -> Selection:
    """Upsample and downsample documents so each `source` gets its weighted share of the words.

    The report has one row per input row: `doc_id`, its `size` in words, its source's `source_size`
    and `target`, the words it contributes (`taken`), its number of `copies`, and `source`. The output
    documents are the input rows, each repeated `copies` times. Results are deterministic regardless
    of partitioning.

    Null is treated as a source of its own. Null text counts as zero words, and documents with no
    words get only the guaranteed copies. Rows with the same id and text share a random draw, so they
    tie and are sampled together. Empty input yields empty output. Other columns pass through and may
    have any name. Text size is limited only by the maximum row size.

    Args:
        weights: Rows of `source` and `weight`. Weights are summed per source, and sources without
            a positive weight are excluded.
        volume: The target word count, as a multiple of the input word count.
        max_epochs: The maximum number of copies of a document. If a source cannot meet its target
            within this limit, the shortfall is redistributed among the others by weight.
    """
    sampling_columns = named_columns(
        origin="struct(source)", size=word_count("text"), draw=uniform_draw("mix", seed)
    )
    stratified_docs = (
        with_document_struct(docs, "doc_id", "text", "source")
        .select("document", "doc_id", *sampling_columns)
        .select("*", *named_columns(band="int(log2(greatest(2 * size, 1)))"))
    )
    doc_sizes = store(
        stratified_docs.drop("document").withColumn(
            "serial", monotonically_increasing_id()
        )
    )
    strata = store(
        _allocate_quotas(
            _allocate_targets(
                _compute_source_stats(doc_sizes, weights), volume, max_epochs
            )
        )
    )
    hot_keys = find_hot_keys(doc_sizes, *_STRATUM_KEYS)

    def join_on_stratum(df: DataFrame, plan: DataFrame) -> DataFrame:
        return salted_join(
            df, plan, _STRATUM_KEYS, "left", spread_by="draw", hot=hot_keys
        )

    ranks = join_on_stratum(doc_sizes, strata).select(
        *_STRATUM_KEYS, "quota", "serial", *named_columns(cutoff=_PARETO_RANK)
    )
    ordered = with_row_number(
        ranks.filter("quota > 0"), ["cutoff", "serial"], "place", _STRATUM_KEYS
    )
    cutoffs = ordered.filter("place = quota").select(*_STRATUM_KEYS, "cutoff")
    plan = store(strata.join(cutoffs, _STRATUM_KEYS, "left"))

    copies = f"certain + IF({_PARETO_RANK} <= cutoff, 1, 0)"
    report = join_on_stratum(doc_sizes, plan).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        *named_columns(taken=f"size * ({copies})", copies=copies),
        "origin.source",
    )
    resampled = join_on_stratum(stratified_docs, plan).selectExpr(
        "document", f"explode(array_repeat(0, {copies}))"
    )
    return Selection(report, resampled.select("document.*"))


def _compute_source_stats(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute each source's size, weight and bands (fewer than 64, longest documents first)."""
    bands = doc_sizes.groupBy(*_STRATUM_KEYS).agg(
        *named_columns(
            documents="count(*)", words="sum(size)", squares="sum(double(size) * size)"
        )
    )
    sources = bands.groupBy("origin").agg(
        *named_columns(
            source_size="sum(words)",
            bands="sort_array(collect_list(struct(band, documents, words, squares)), false)",
        )
    )
    source_weights = weights.groupBy(*named_columns(origin="struct(source)")).agg(
        *named_columns(given="sum(weight)")
    )
    weighted = sources.join(source_weights, "origin", "left")
    return store(
        weighted.select(
            *sources.columns, *named_columns(weight="greatest(double(given), 0D)")
        )
    )


def _allocate_targets(sources: DataFrame, volume: float, max_epochs: int) -> DataFrame:
    """Allocate word targets by weighted water-filling, so sources below their cap absorb the rest."""
    capacity = f"double(source_size) * {max_epochs}"
    level = 0.0
    while True:
        allocation = f"weight * {sql_literal(level)}"
        is_capped = f"{allocation} >= {capacity}"
        remaining_budget = f"sum(source_size) * {sql_literal(volume)} - sum(IF({is_capped}, {capacity}, 0))"
        next_level_expr = (
            f"try_divide({remaining_budget}, sum(IF({is_capped}, 0, weight)))"
        )
        next_level = sources.selectExpr(next_level_expr).first()[0]
        if next_level is None or next_level <= level * (1 + 1e-12):
            return sources.select(
                "*", *named_columns(target=f"least({allocation}, {capacity})")
            )
        level = next_level


def _allocate_quotas(sources: DataFrame) -> DataFrame:
    """Return one row per band with its guaranteed copies (`certain`) and sample size (`quota`).

    Each band's rounding error is carried over to the next band, whose documents are shorter.
    """

    def estimate_doc_size(fraction: str) -> str:
        """Return SQL for a sampled document's expected size. Smaller fractions are more size-biased."""
        mean = "b.words / b.documents"
        size_weighted_mean = "b.squares / greatest(b.words, 1)"
        return f"({fraction} * {mean} + (1 - {fraction}) * {size_weighted_mean})"

    word_budget = "(so_far.owed + epochs % 1 * b.words)"
    unclamped_quota = (
        f"bigint(round(try_divide({word_budget}, {estimate_doc_size('epochs % 1')})))"
    )
    quota = f"least(greatest({unclamped_quota}, 0), b.documents)"
    quotas = f"""aggregate(
        bands,
        struct(0D AS owed, CAST(array() AS ARRAY<BIGINT>) AS quotas),
        (so_far, b) -> struct(
            {word_budget} - {quota} * {estimate_doc_size(f"{quota} / b.documents")} AS owed,
            array_append(so_far.quotas, {quota}) AS quotas
        )
    ).quotas"""
    return (
        sources.select("*", *named_columns(epochs="target / greatest(source_size, 1)"))
        .selectExpr("*", f"posexplode({quotas}) AS (at, quota)")
        .select("*", *named_columns(certain="int(epochs)", own="bands[at]"))
        .select("origin", "source_size", "target", "certain", "quota", "own.*")
    )
