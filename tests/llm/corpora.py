"""Small synthetic corpora and shared helpers for the tests."""

import random

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.builders import make_df

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMN_NAMES = (
    """band content copies count cut document draw fingerprint gumbel_key keep_id kept
    label length log_weight member n_words offset origin piece rank removed salt sequence_id serial
    size target text_sha256 turn version weighed weight with.dot""".split()
)

# Null, empty and blank texts, whitespace variants, null ids, duplicate rows and duplicate ids.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n"),
    (903, "\x0b\x0c"),
    (904, "one"),
    (905, " One\ttwo "),
    (906, "no\N{NO-BREAK SPACE}break\x1cor\x85unit\N{IDEOGRAPHIC SPACE}\x00 ÉCOLE 😀"),
    (None, "a row without an id"),
    (None, None),
    (907, "the very same row twice"),
    (907, "the very same row twice"),
    (908, "one id with this text"),
    (908, "and also with another"),
    (-(2**63), "the smallest id there is"),
]


def prose(
    rng: random.Random, num_words: int, syllables: str = "ta ri mon el su ka ben do"
) -> str:
    """Generate sentences of random words built from the given syllables."""
    syllable_list, sentences = syllables.split(), []
    while num_words > 0:
        size = min(num_words, rng.randint(4, 12))
        words = (
            "".join(rng.choices(syllable_list, k=rng.randint(1, 3)))
            for _ in range(size)
        )
        sentences.append(" ".join(words).capitalize() + ".")
        num_words -= size
    return " ".join(sentences)


def documents(spark: SparkSession, rows: list, partitions: int = 3) -> DataFrame:
    """Build a repartitioned documents DataFrame with all colliding columns and a map column."""
    extra_cols = [lit(f"own {name}").alias(name) for name in COLLIDING_COLUMN_NAMES]
    tags = create_map(lit("id"), "doc_id").alias("tags")
    return (
        make_df(spark, DOCUMENT_SCHEMA, rows)
        .repartition(partitions)
        .select("*", *extra_cols, tags)
    )


def assert_columns_preserved(output_df: DataFrame, input_df: DataFrame) -> None:
    """Assert that an operator preserved the input schema and the colliding columns' values."""
    assert output_df.dtypes == input_df.dtypes
    values = output_df.select(*(f"`{name}`" for name in COLLIDING_COLUMN_NAMES)).first()
    assert list(values) == [f"own {name}" for name in COLLIDING_COLUMN_NAMES]


def compute_component_min_ids(ids: list, edges: list[tuple[int, int]]) -> list:
    """Return the smallest non-null id in each node's connected component. Edges index `ids`."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [
        min({ids[node] for node in component} - {None}, default=None)
        for component in components
    ]


def reference_uniform_draw(purpose: str, seed: int, doc_id: int, text: str) -> float:
    """Compute a document's hash-based uniform draw without Spark."""
    state = 42
    int_bytes = (value.to_bytes(8, "little") for value in (seed, doc_id))
    for part in (purpose.encode(), *int_bytes, text.encode()):
        state = xxhash.xxh64_intdigest(part, state)
    return ((state >> 12) + 0.5) / 2**52
