"""Main-text extraction from web pages, using a wrapper inferred from all pages of each host.

Each page is reduced to a single-page wrapper: its structure without the text. These are merged by
host and salt, then by host, so wrapper inference never shuffles full pages, even for large hosts.
Salts and merge order are derived from page content, so wrappers are independent of partitioning.

A wrapper records which text belongs to the template, which slots hold links, and where the prose
varies across a host. The `articles` module uses this to locate each page's article region.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, explode
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from callsheet.functions.expressions import named_columns
from callsheet.llm.articles import (
    MIN_TEMPLATE_PAGES,
    ArticleExtractor,
    strip_boilerplate,
)
from callsheet.llm.markup import TEXT_TAG, parse_page
from callsheet.llm.words import limit_arrow_batch_size
from callsheet.llm.wrappers import (
    Term,
    from_bytes,
    generalise,
    label_paths,
    to_bytes,
    prune_paths,
    build_wrapper,
)
from callsheet.operators.skew import salted_join
from callsheet.session import get_shuffle_partitions
from callsheet.sources.scratch import store

_HOST_EXPR = r"""
    lower(regexp_extract(coalesce(url, ''), r'^\s*(?:[^/?#]*//)?(?:[^/?#]*@)?([^/?#:\s]*)'))
"""
_HOST_BATCH_SIZE = 500
_NUM_SALTS = 256

_OUTLINE_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "content": pa.binary(),
        "wrapper": pa.binary(),
        "paths": pa.list_(pa.int64()),
    }
)
_WRAPPER_SCHEMA = pa.schema({"host": pa.string(), "wrapper": pa.binary()})


def extract_main_text(
    pages: DataFrame, host_wrappers: DataFrame | None = None
) -> DataFrame:
    """Return `page_id`, `url` and the article `text` extracted from each row's full `html`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by a blank line. HTML that is null or has no article yields empty text. A page with no host or
    no host wrapper falls back to its own single-page wrapper. Ties between regions go to the first.

    Duplicate rows are preserved, and empty input yields empty output. Other columns are ignored
    and may have any name. Page length and depth are unlimited; memory use is about 1 KB per element.

    Args:
        host_wrappers: The output of `infer_wrappers` for an earlier crawl. By default, wrappers
            are inferred from `pages`.
    """
    limit_arrow_batch_size(pages)
    resolved_wrappers = (
        store(infer_wrappers(pages)) if host_wrappers is None else host_wrappers
    )

    @arrow_udf("string")
    def extract(htmls: pa.Array, wrappers: pa.Array) -> pa.Array:
        get_extractor = lru_cache(_HOST_BATCH_SIZE)(
            lambda wrapper: ArticleExtractor(from_bytes(wrapper))
        )

        def extract_page_text(html: pa.StringScalar, wrapper: pa.BinaryScalar) -> str:
            page = strip_boilerplate(parse_page(html.as_py() or ""))
            extractor = (
                get_extractor(wrapper.as_py())
                if wrapper.is_valid
                else ArticleExtractor(build_wrapper(page))
            )
            return extractor.main_text(page)

        return pa.array(map(extract_page_text, htmls, wrappers), pa.string())

    with_host = pages.select("page_id", "url", "html", *named_columns(host=_HOST_EXPR))
    with_wrapper = salted_join(
        with_host, resolved_wrappers, ["host"], "left", spread_by="struct(page_id, url)"
    )
    return with_wrapper.select(
        "page_id", "url", extract("html", "wrapper").alias("text")
    )


def infer_wrappers(pages: DataFrame, max_terms: int = 1_000) -> DataFrame:
    """Infer one `wrapper` per `host` by generalising over all of its pages.

    Pages are deduplicated per host on their text after boilerplate removal.

    Args:
        max_terms: Pruning threshold. For a host with more label paths than this, paths found on
            fewer than `MIN_TEMPLATE_PAGES` of its pages are dropped, as they cannot be part of the
            template. All other terms are kept, so this does not cap the wrapper's size.
    """
    with_host = pages.select(*named_columns(host=_HOST_EXPR), "html").where(
        "host <> '' AND html IS NOT NULL"
    )
    by_content = with_host.mapInArrow(
        _outline_pages, from_arrow_schema(_OUTLINE_SCHEMA)
    ).groupBy("host", "content")
    deduplicated = by_content.agg(*named_columns(outline="min(struct(wrapper, paths))"))
    outlines = store(deduplicated.select("host", "content", "outline.*"))
    with_rare_paths = outlines.join(
        store(_find_rare_paths(outlines, max_terms)), ["host", "content"], "left"
    )
    salt = named_columns(salt=f"pmod(xxhash64(content), {_NUM_SALTS})")
    return _merge_wrappers(
        _merge_wrappers(
            with_rare_paths.select("host", "wrapper", "rare", *salt), "host", "salt"
        ),
        "host",
    )


def _outline_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each page's `wrapper`, label `paths` and text digest (`content`)."""

    def build_outline(host: str, html: str) -> tuple:
        page = strip_boilerplate(parse_page(html))
        page_text = "\n".join(node.text for node in page.walk() if node.tag == TEXT_TAG)
        term = build_wrapper(page)
        return (
            host,
            xxh3_128_digest(page_text.encode()),
            to_bytes(term),
            sorted({*label_paths(term)}),
        )

    return _to_record_batches(
        (build_outline(**row) for row in _iter_rows(batches)), _OUTLINE_SCHEMA
    )


def _find_rare_paths(outlines: DataFrame, max_terms: int) -> DataFrame:
    """List each outline's paths that are `rare` host-wide, for hosts with over `max_terms` paths."""
    paths = outlines.select("host", "content", explode("paths").alias("path"))
    path_counts = store(paths.groupBy("host", "path").count())
    large_hosts = path_counts.groupBy("host").count().where(f"count > {max_terms}")
    rare_paths = store(
        path_counts.where(f"count < {MIN_TEMPLATE_PAGES}").join(
            large_hosts, "host", "left_semi"
        )
    )
    matched_paths = salted_join(
        paths, rare_paths, ["host", "path"], "left_semi", spread_by="content"
    )
    return matched_paths.groupBy("host", "content").agg(
        *named_columns(rare="collect_set(path)")
    )


def _merge_wrappers(wrappers: DataFrame, *keys: str) -> DataFrame:
    """Merge to one `host` and `wrapper` per key, first pruning any `rare` paths listed in a row."""

    def load_wrapper(row: dict) -> Term:
        wrapper = from_bytes(row["wrapper"])
        return prune_paths(wrapper, set(row["rare"])) if row.get("rare") else wrapper

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(_iter_rows(batches), itemgetter("host", *keys))
        terms = (
            (host, reduce(generalise, map(load_wrapper, rows)))
            for (host, *_), rows in groups
        )
        return _to_record_batches(
            ((host, to_bytes(merged)) for host, merged in terms), _WRAPPER_SCHEMA
        )

    repartitioned = wrappers.repartition(get_shuffle_partitions(wrappers), *keys)
    return repartitioned.sortWithinPartitions(*keys, "wrapper").mapInArrow(
        merge_partition, from_arrow_schema(_WRAPPER_SCHEMA)
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row.as_py() for batch in batches for row in batch.to_struct_array())


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch_rows in batched(rows, _HOST_BATCH_SIZE):
        yield pa.record_batch(list(map(list, zip(*batch_rows))), schema=schema)
