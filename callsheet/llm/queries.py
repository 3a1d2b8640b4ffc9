"""Queries that run the operators with production settings on a folder of `<table>.parquet` inputs.

The inputs are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality),
`pages` (page_id, url, html), `embeddings` (vec_id, embedding, label) and `conversations` (conv_id,
turn, role, text).
"""

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, expr

from callsheet.functions.expressions import sql_literals, named_columns
from callsheet.llm.chat import format_in_parts
from callsheet.llm.chat_digests import compute_digests
from callsheet.llm.embedding_dedup import dedup_embeddings
from callsheet.llm.exact_dedup import dedup_exact
from callsheet.llm.hard_negatives import mine_hard_negatives
from callsheet.llm.html_extraction import extract_main_text
from callsheet.llm.language import identify_languages, train_language_model
from callsheet.llm.manifest import build_manifest
from callsheet.llm.mixing import mix_sources
from callsheet.llm.packing import pack_pieces
from callsheet.llm.quality import labelled_examples, resample_by_importance
from callsheet.llm.selection import Selection
from callsheet.llm.sharding import write_shards
from callsheet.llm.simhash import dedup_simhash
from callsheet.llm.substring_dedup import remove_repeated_passages
from callsheet.llm.tokenizing import tokenize_pieces
from callsheet.llm.words import collapse_whitespace
from callsheet.operators.ordering import with_row_number
from callsheet.sources.files import escape_glob
from callsheet.sources.scratch import store

SHARDS = 8
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_input(
    spark: SparkSession, folder: str, table_name: str = "documents"
) -> DataFrame:
    """Read an input table with all of its columns."""
    return spark.read.parquet(escape_glob(f"{folder}/{table_name}.parquet"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's retained copy and copy count from exact deduplication."""
    return dedup_exact(read_input(spark, folder)).report


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts_df = extract_main_text(read_input(spark, folder, "pages"))
    return texts_df.select("*", *named_columns(n_chars="bigint(length(text))"))


def compute_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    return select_mix(read_input(spark, folder)).report


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's similarity to those labelled as good, and report whether it is kept."""
    return select_quality(read_input(spark, folder), folder).report


def conversation_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Compute digests of each conversation's turns and loss text, parsed from its formatted text."""
    return compute_digests(format_in_parts(read_input(spark, folder, "conversations")))


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    report_df = select_distinct(read_input(spark, folder)).report
    return report_df.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into training sequences and return each piece's position and checksum."""
    pieces = build_training_pieces(read_input(spark, folder))
    return pack_pieces(pieces.drop("token_ids"), SEQUENCE_TOKENS)


def detect_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained with 20% of the documents held out."""
    is_held_out = expr("coalesce(crc32(string(doc_id)) % 5 = 0, true)")
    docs = read_input(spark, folder)
    predictions_df = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), *predictions_df.columns[1:]
    )


def find_similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate count (cosine similarity >= 0.9) and cluster."""
    return dedup_embeddings(read_input(spark, folder, "embeddings"), 0.9)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 20-word passages; report each document's word counts and remaining text hash."""
    deduped_df = remove_repeated_passages(read_input(spark, folder), window=20)
    digest = named_columns(
        kept_sha256=f"sha2(trim({collapse_whitespace('text')}), 256)"
    )
    return deduped_df.select("doc_id", "n_words", "n_removed", *digest)


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Return (anchor, positive, hard negative) triples for training an embedding model."""
    return build_training_triples(read_input(spark, folder, "embeddings"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle documents into shards and return each one's position, stored size and checksum.

    Shards are balanced by row count, so `law` is `rows`. Unlike key-based sharding, adding a shard
    reshuffles all rows, so `grown_shard` is null.
    """
    sharded_df = write_shards(read_input(spark, folder), SHARDS, from_files=True)
    return sharded_df.selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "coalesce(crc32(text), 0) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def build_document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Store a Merkle manifest with one subtree per language; return each document's leaf and proof."""
    return store(build_manifest(read_input(spark, folder)))


def select_quality(docs: DataFrame, folder: str) -> Selection:
    """Resample documents towards those labelled as good, sampling at the labels' pass rate.

    Assumes the labelled documents are a representative sample. If there are none, all documents
    containing words are kept.
    """
    spark = docs.sparkSession
    labels_df = read_input(spark, folder, "labels")
    (pass_rate,) = labels_df.selectExpr("coalesce(avg(int(quality = 1)), 1)").first()
    target_docs = labelled_examples(
        read_input(spark, folder), labels_df.filter("quality = 1")
    )
    return resample_by_importance(docs, target_docs, share=pass_rate)


def select_distinct(docs: DataFrame) -> Selection:
    """Deduplicate documents by SimHash of 3-word shingles, within a Hamming distance of 2."""
    return dedup_simhash(docs, shingle_words=3, max_distance=2)


def select_mix(docs: DataFrame, weights: Sequence[int] = (5, 2, 1)) -> Selection:
    """Mix sources to 150% of the input word count, using at most two epochs.

    Weights are assigned round-robin to the sources in name order.
    """
    sources_df = with_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")], "place"
    )
    weight_expr = f"array({sql_literals(weights)})[int((place - 1) % {len(weights)})]"
    weights_df = sources_df.select("source", *named_columns(weight=weight_expr))
    return mix_sources(docs, weights_df, volume=1.5, max_epochs=2)


def build_training_triples(vectors: DataFrame) -> DataFrame:
    """Build training triples, using every hundredth id as an anchor.

    Each anchor gets five positives, each with five negatives at 80% to 100% of the positive's score.
    """
    return mine_hard_negatives(vectors, col("vec_id") % 100 == 0)


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces that fit a sequence, with checksums for loaders to verify.

    The tokenizer is loaded from `tokenizer_dir`, falling back to the `TOKENIZER_DIR` env variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_pieces(docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return pieces.select(
        *pieces.columns[:-1], *named_columns(ids_crc32="crc32(token_ids)"), "token_ids"
    )
