"""Fuzzy matching of strings at edit distance one, without a cross join.

Two strings differ by one character exactly when they share the prefix and suffix around a single
position. Using both parts as the join key yields only true near matches, whereas blocking on a
prefix or suffix alone would pair up all strings that share a common one.
"""

from pyspark.sql import DataFrame


def find_one_edit_candidates(
    input_df: DataFrame,
    input_column: str,
    reference_df: DataFrame,
    reference_column: str,
) -> DataFrame:
    """Return `xxhash64` pairs of input and reference strings that may be one edit apart.

    An edit inserts, deletes or substitutes a character. There are no false negatives, but the
    (`typed_hash`, `known_hash`) rows also include exact matches and hash collisions, so check the
    edit distance after joining the strings back. Only hashes are shuffled, and the reference side
    generates the fewest.
    """
    prefix = "left(text, at)"
    suffix = "substr(text, at + 2)"
    remainder = "substr(text, at + 1)"
    wildcard_key = f"xxhash64(at, {prefix}, {suffix})"
    missing_char_key = f"xxhash64(at, {prefix}, {remainder})"
    extra_char_key = f"xxhash64({prefix} || {suffix})"
    exact_key = "xxhash64(text)"

    input_patterns = _generate_edit_patterns(
        input_df, input_column, wildcard_key, missing_char_key, extra_char_key
    )
    reference_patterns = _generate_edit_patterns(
        reference_df,
        reference_column,
        f"IF(at < length(text), {wildcard_key}, {exact_key})",
    )
    # Force a sort-merge join: size estimates ignore the explode, so a broadcast is unsafe.
    pairs = input_patterns.join(reference_patterns.hint("merge"), "pattern").drop(
        "pattern"
    )
    return pairs.toDF("typed_hash", "known_hash").distinct()


def _generate_edit_patterns(
    df: DataFrame, column: str, *pattern_exprs: str
) -> DataFrame:
    """Pair each distinct string's hash with every pattern, evaluated at each offset `at`."""
    return (
        df.selectExpr(f"{column} AS text")
        .distinct()
        .selectExpr("text", "explode(sequence(0, length(text))) AS at")
        .selectExpr(
            "xxhash64(text) AS text_hash",
            f"explode(array({', '.join(pattern_exprs)})) AS pattern",
        )
    )
