"""Score publishers by size.

Percentiles keep a few outliers from dominating the score. Downloads and users are highly
correlated, so they are averaged into one *volume* metric before being weighted against revenue.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last

from callsheet.functions.expressions import named_columns, rounded_ratio
from callsheet.operators.ordering import with_row_number, sort_keys, with_rank_stats
from callsheet.operators.performance import MEASURES
from callsheet.params import Params

SCORE_COLUMNS = (
    "rank",
    "performance_score",
    "volume_percentile",
    "revenue_percentile",
    *(f"{measure}_rank" for measure in MEASURES),
)

_SCORE_SCALE_FACTOR = 10_000

# A larger weight denominator, multiplied by the publisher count, could overflow 64 bits.
_MAX_NARROW_DENOMINATOR = 1_000_000


def weighted_percentile_expr(numerator: int | str, denominator: int | str) -> str:
    """Build the SQL score of a `with_rank_stats` row, weighting volume by `numerator / denominator`.

    The score is an exact fraction until it is rounded to four decimal places, so ties and ranks
    never depend on floating-point error.
    """
    if isinstance(denominator, int) and denominator > _MAX_NARROW_DENOMINATOR:
        numerator = f"{numerator}BD"
        denominator = f"{denominator}BD"
    volume_points = f"{numerator} * (downloads_below + users_below)"
    points = f"{volume_points} + 2 * ({denominator} - {numerator}) * revenue_below"
    max_points = f"2 * {denominator} * greatest(population - 1, 1)"
    return f"{rounded_ratio(points, max_points, _SCORE_SCALE_FACTOR)} / {_SCORE_SCALE_FACTOR}D"


def rank_by_score(scored: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add a 1-based `rank` with no ties, ordered by score, then revenue, then publisher id."""
    approx_key, exact_key = sort_keys("revenue")
    with_sort_keys = scored.select(
        "*", *named_columns(_revenue=approx_key, _exact_revenue=exact_key)
    )
    sort_order = map(
        desc_nulls_last, ("performance_score", "_revenue", "_exact_revenue")
    )
    ranked = with_row_number(
        with_sort_keys, [*sort_order, "publisher_id"], "rank", within
    )
    return ranked.drop("_revenue", "_exact_revenue")


def publisher_scores(
    publishers: DataFrame, params: Params, within: Sequence[str] = ()
) -> DataFrame:
    """Add `SCORE_COLUMNS`: each publisher's overall rank and the underlying metrics.

    A null measure ranks last for that measure and, by default, gets the highest percentile.
    `publishers` is read more than once, so it should be materialized or checkpointed.
    """
    measure_ranks = {
        f"{m}_rank": f"1 + IF({m} IS NULL, population - {m}_unknown, {m}_above)"
        for m in MEASURES
    }
    score_exprs = {
        "performance_score": weighted_percentile_expr(
            *params.exact_weight.as_integer_ratio()
        ),
        "volume_percentile": weighted_percentile_expr(1, 1),
        "revenue_percentile": weighted_percentile_expr(0, 1),
        **measure_ranks,
    }
    rank_stats = with_rank_stats(publishers, "publisher_id", MEASURES, within)
    if params.unknown_is_smallest:
        below_counts = {
            f"{m}_below": f"IF({m} IS NULL, 0, {m}_below + {m}_unknown)"
            for m in MEASURES
        }
        rank_stats = rank_stats.select(
            *rank_stats.drop(*below_counts).columns, *named_columns(**below_counts)
        )
    return rank_by_score(
        rank_stats.select(*publishers.columns, *named_columns(**score_exprs)), within
    )
