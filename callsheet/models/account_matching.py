"""Predict account-publisher matches. Scores only rank the review queue; no records are linked."""

from datetime import datetime

from pyspark.sql import DataFrame

from callsheet.functions.expressions import sql_literal, named_columns
from callsheet.models.learning import (
    FeatureSpec,
    Predictions,
    classify,
    evaluate_classifier,
)
from callsheet.operators.matching import HOLDINGS_SUFFIX, is_holding_company
from callsheet.operators.skew import find_hot_keys, salted_join
from callsheet.plans.market import Market
from callsheet.sources.scratch import materialize

# Edit distances use a threshold of 2; larger distances return -1.
_ACCOUNT_STEM = (
    rf"regexp_replace(nullif(account_name_key, ''), r'{HOLDINGS_SUFFIX}\z', '')"
)
_NAME_EDIT_DISTANCE = f"levenshtein({_ACCOUNT_STEM}, nullif(publisher_name_key, ''), 2)"
_DOMAIN_EDIT_DISTANCE = "levenshtein(company_domain, publisher_domain, 2)"


def _domain_contains_name(domain: str, name_key: str) -> str:
    return f"contains(replace({domain}, '-', ''), nullif(replace({name_key}, ' ', ''), ''))"


FEATURES = FeatureSpec(
    numeric=[
        """size(array_intersect(split(account_name_key, ' '), split(publisher_name_key, ' ')))
            / size(array_union(split(account_name_key, ' '), split(publisher_name_key, ' ')))"""
    ],
    categorical=[
        _NAME_EDIT_DISTANCE,
        _DOMAIN_EDIT_DISTANCE,
        f"array({_NAME_EDIT_DISTANCE}, {_DOMAIN_EDIT_DISTANCE})",
        "shares_name",
        "shares_domain",
        is_holding_company("account_name_key"),
        "contains(lower(account_name), lower(publisher_name))",
        _domain_contains_name("company_domain", "publisher_name_key"),
        _domain_contains_name("company_domain", _ACCOUNT_STEM),
        _domain_contains_name("publisher_domain", _ACCOUNT_STEM),
        "contains(company_domain, substring_index(publisher_domain, '.', 1))",
    ],
)


def predict_matches(
    market: Market, reviews_df: DataFrame, cutoff: datetime
) -> Predictions:
    """Train on reviews before the cutoff and score the pairs reviewed on or after it."""
    pair_keys = ["crm_id", "publisher_id"]
    features_df = materialize(
        salted_join(
            reviews_df,
            _describe(reviews_df.select(*pair_keys), market),
            pair_keys,
            spread_by="review_id",
        )
    )
    scored_df = classify(
        features_df.filter(f"reviewed_at < {sql_literal(cutoff)}"),
        features_df.filter(f"reviewed_at >= {sql_literal(cutoff)}"),
        FEATURES,
        label="is_same_company",
        out="match_probability",
    )
    result_df = scored_df.select(
        "review_id", *pair_keys, "is_same_company", "match_probability"
    )
    return evaluate_classifier(result_df, "is_same_company", "match_probability")


def _describe(pairs_df: DataFrame, market: Market) -> DataFrame:
    """Add names and domains to each distinct pair whose account and publisher both exist.

    A publisher may have any number of name and domain variants. Exact matches are checked against
    all of them, and similarity is measured against the variant that most of its apps use.
    """
    variant_cols = ["publisher_name", "publisher_name_key", "publisher_domain"]
    completeness = "int(publisher_name IS NOT NULL) + int(publisher_domain IS NOT NULL)"
    canonical_df = (
        market.apps.groupBy("publisher_id", *variant_cols)
        .count()
        .groupBy("publisher_id")
        .agg(
            *named_columns(
                usual=f"max(struct({completeness}, count, {', '.join(variant_cols)}))"
            )
        )
        .select("publisher_id", *(f"usual.{column}" for column in variant_cols))
    )
    accounts_df = market.accounts.select(
        "crm_id", "account_name", "account_name_key", "company_domain"
    )
    lookups = (
        ("crm_id", "publisher_id", accounts_df),
        ("publisher_id", "crm_id", canonical_df),
    )

    enriched_df = pairs_df.distinct()
    for join_key, salt_col, lookup_df in lookups:
        hot_keys = find_hot_keys(pairs_df, join_key)
        enriched_df = salted_join(
            enriched_df, lookup_df, [join_key], spread_by=salt_col, hot=hot_keys
        )
    for kind, column in (("name", "account_name_key"), ("domain", "company_domain")):
        keys_df = market.publisher_keys.filter(f"key_kind = '{kind}'").selectExpr(
            "publisher_id", f"match_key AS {column}", f"true AS shares_{kind}"
        )
        enriched_df = salted_join(
            enriched_df,
            keys_df,
            ["publisher_id", column],
            "left",
            spread_by="crm_id",
            hot=hot_keys,
        )
    return enriched_df
