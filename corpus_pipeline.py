"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the input folder. All but the last
pass their input columns through unchanged, whatever their names; the last reads only `doc_id` and
`text`. The first stage drops texts that are null or contain no words. Rows with the same id and
text tie there and are kept or dropped together, and the second stage deduplicates them. Among exact
or near duplicates the smallest id is kept, with nulls ordered last. A null source is treated as its
own source, long texts are not truncated, and empty input gives empty output. Each operator in
`callsheet.llm` documents how it handles these edge cases when used on its own.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from callsheet.llm import queries
from callsheet.llm.exact_dedup import dedup_exact
from callsheet.llm.packing import pack_pieces
from callsheet.session import create_session_builder
from callsheet.sources.scratch import new_scratch_path, scratch_scope
from callsheet.sources.tables import StoredTable


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no words and those classed as low quality using the folder's labels."""
    return queries.select_quality(docs, sf_dir).documents


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the smallest id."""
    return dedup_exact(docs).documents


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near duplicates, keeping the row with the smallest id in each cluster."""
    return queries.select_distinct(docs).documents


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source mixing weights, returning each row zero, one or two times."""
    return queries.select_mix(docs).documents


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its `sequence_id`, `offset` and `token_ids`."""
    packed = pack_pieces(queries.build_training_pieces(docs), queries.SEQUENCE_TOKENS)
    return packed.select(*packed.drop("token_ids").columns, "token_ids")


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the folder's `documents`, writing each stage's output as Parquet."""
    return run_resumably(spark, sf_dir, new_scratch_path(spark, "corpus")).read()


def run_resumably(spark: SparkSession, sf_dir: str, run_folder: str) -> StoredTable:
    """Run the stages, checkpointing each to `<run_folder>/<stage>`, and return the final table.

    Calling again with the same folder resumes after the last completed stage, so an interruption
    loses at most one stage. Earlier outputs are not read again and may be expired. New inputs need
    a new folder. A stage's scratch tables are released as soon as its output is written.
    """
    tables = [StoredTable(spark, f"{run_folder}/{name}") for name, _ in STAGES]
    num_completed = max(
        (number for number, table in enumerate(tables, 1) if table.exists()), default=0
    )
    docs = (
        tables[num_completed - 1].read()
        if num_completed
        else queries.read_input(spark, sf_dir)
    )
    for (_, stage), table in zip(
        STAGES[num_completed:], tables[num_completed:], strict=True
    ):
        with scratch_scope(spark):
            docs = table.replace(stage(spark, docs, sf_dir))
    return tables[-1]


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run or resume the pipeline, and print the Parquet folder that holds the packed chunks."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument("inputs", help="folder of documents.parquet and labels.parquet")
    parser.add_argument(
        "run", help="folder for the stages' results; name it again to resume"
    )
    args = parser.parse_args(arguments)
    spark = spark or create_session_builder("corpus-pipeline").getOrCreate()
    print(*run_resumably(spark, args.inputs, args.run).folders())


if __name__ == "__main__":
    main()
