"""Tests for the corpus pipeline stages and for predefined queries against their SQL definitions."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from callsheet.llm import queries
from callsheet.sources.files import escape_glob
from callsheet.sources.scratch import store
from callsheet.sql_definitions import load_sql_definition
from tests.builders import make_df, collect_sorted_rows
from tests.comparison import assert_matches_sql
from tests.llm.corpora import EDGE_CASE_ROWS, assert_columns_preserved, documents, prose


def write_inputs(spark, input_dir, rows):
    documents(spark, rows).write.parquet(f"{input_dir}/documents.parquet")
    # About 1% of labels are negative (junk). Only 40 of the positive documents are in the input.
    positive_ids = [*range(40), *range(1_000, 1_070), None]
    labels = [*((doc_id, 1) for doc_id in positive_ids), (41, None), (1_070, 0)]
    make_df(spark, "doc_id BIGINT, quality BIGINT", labels).write.parquet(
        f"{input_dir}/labels.parquet"
    )
    return str(input_dir)


@pytest.mark.parametrize("query", [queries.exact_copies, queries.repeated_passages])
def test_query_matches_sql_definition(spark, sample, query):
    assert_matches_sql(
        query(spark, sample), load_sql_definition(query.__name__), sample
    )


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rng = random.Random(7)
    texts = [prose(rng, 20_000), *(prose(rng, 200) for _ in range(99))]
    # Add a deliberately corrupted text, an exact duplicate and a near duplicate.
    texts += [
        " | ".join(texts[1].split()),
        texts[2].replace(" ", "\n"),
        texts[0] + " More.",
    ]
    rows = [
        (doc_id, text, None, "abc"[doc_id % 3]) for doc_id, text in enumerate(texts)
    ]
    input_dir = write_inputs(spark, tmp_path, [*rows, rows[5], *EDGE_CASE_ROWS])

    docs, ids_by_stage = queries.read_input(spark, input_dir), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = store(stage(spark, docs, input_dir))
        assert_columns_preserved(result, docs)
        docs = result
        ids_by_stage.append(
            [
                doc_id
                for (doc_id,) in collect_sorted_rows(
                    docs.filter("source IS NOT NULL"), "doc_id"
                )
            ]
        )
    clean_ids = list(range(100))
    assert ids_by_stage[:3] == [
        sorted([*clean_ids, 5, 101, 102]),
        [*clean_ids, 102],
        clean_ids,
    ]
    assert {ids_by_stage[3].count(doc_id) for doc_id in clean_ids} == {1, 2}

    packed_df = store(corpus_pipeline.pack_sequences(spark, docs, input_dir))
    assert collect_sorted_rows(
        packed_df.filter("piece = 0"), "doc_id"
    ) == collect_sorted_rows(docs, "doc_id")
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, input_dir)
    ) == collect_sorted_rows(packed_df)
    resumable = corpus_pipeline.run_resumably(spark, input_dir, f"{input_dir}/run")
    assert collect_sorted_rows(resumable.read()) == collect_sorted_rows(packed_df)


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    started_stages, scratch_files = [], []

    def drop_odd(spark, docs, input_dir):
        started_stages.append("drop_odd")
        even_df = store(docs.filter("doc_id % 2 = 0"))
        scratch_files.extend(Path(urlparse(file).path) for file in even_df.inputFiles())
        return even_df

    def fail_once(spark, docs, input_dir):
        is_first_attempt = "fail_once" not in started_stages
        started_stages.append("fail_once")
        return docs.filter(
            f"IF({is_first_attempt} AND doc_id = 4, raise_error('outage'), doc_id > 0)"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("even", drop_odd), ("positive", fail_once)]
    )
    inputs = write_inputs(spark, tmp_path, [(doc_id, "text") for doc_id in range(7)])
    args = [inputs, str(tmp_path / "run[1]")]
    with pytest.raises(Exception, match="outage"):
        corpus_pipeline.main(args, spark)
    capsys.readouterr()
    for _ in ("resumed", "already finished"):
        corpus_pipeline.main(args, spark)

    assert started_stages == ["drop_odd", "fail_once", "fail_once"]
    (output_path,) = set(capsys.readouterr().out.splitlines())
    assert collect_sorted_rows(
        spark.read.parquet(escape_glob(output_path)), "doc_id"
    ) == [(2,), (4,), (6,)]
    assert scratch_files and not any(file.exists() for file in scratch_files)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [])).count() == 0
