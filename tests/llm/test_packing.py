"""Tests that chunking and packing preserve token ids and match best-fit decreasing."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from callsheet.llm.packing import assemble_sequences, pack_pieces, plan_slots
from callsheet.llm.queries import TOKENIZER_FILE, build_training_pieces
from callsheet.llm.tokenizing import tokenize_pieces
from tests.builders import make_df, collect_sorted_rows
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose


def get_tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_best_fit(lengths, capacity):
    sequences = []
    for length in sorted(lengths, reverse=True):
        candidates = [
            pieces for pieces in sequences if sum(pieces) + length <= capacity
        ]
        if candidates:
            max(candidates, key=sum).append(length)
        else:
            sequences.append([length])
    return sorted(map(sum, sequences))


def reference_chunks(rows, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        boundaries = [
            0,
            *range(len(ids) % capacity or capacity, len(ids) + 1, capacity),
        ]
        for piece, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            yield doc_id, piece, start, end - start, ids[start:end].tobytes()


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 24), max_size=120))
def test_histogram_plan_matches_best_fit_decreasing(lengths):
    sequence_lengths = defaultdict(int)
    ranks = defaultdict(list)
    for slots in plan_slots(Counter(lengths), 24):
        for i in range(slots.pieces):
            sequence, position = divmod(i, slots.per_sequence)
            sequence += slots.first_sequence
            assert (
                sequence_lengths[sequence]
                == slots.first_offset + position * slots.length
            )
            sequence_lengths[sequence] += slots.length
            ranks[slots.length].append(slots.first_rank + i)
    assert ranks == {
        length: list(range(count)) for length, count in Counter(lengths).items()
    }
    assert sorted(sequence_lengths.values()) == reference_best_fit(lengths, 24)


def test_plan_stays_small_for_a_trillion_pieces():
    rng = random.Random(5)
    histogram = {length: rng.randrange(2 * 10**9) for length in range(1, 1025)}
    assert len(list(plan_slots(histogram, 1024))) < 10_000


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(spark, name):
    code_points = [
        *range(1, 0x3100),
        *range(0x3100, 0xD800, 37),
        *range(0xE000, 0x20000, 11),
    ]
    texts = [
        "".join(f"a{char}1{char}! {char}  " for char in map(chr, code_points)),
        "it's  they'LL\n\n\n x<|endoftext|> <|endoftext 12345",
        " " * 1_100_000 + "x",
        *("a" + " a" * extra for extra in (13, 14, 15, 30)),
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    pieces = tokenize_pieces(
        documents(spark, rows), get_tokenizer_path(name), 16, end_id=2
    ).toArrow()
    actual = Counter(zip(*pieces.to_pydict().values()))
    assert actual == Counter(reference_chunks(rows, get_tokenizer_path(name), 16))


def test_assembled_sequences_contain_every_piece_at_its_offset(spark, as_at_scale):
    rng = random.Random(6)
    rows = [
        *EDGE_CASE_ROWS,
        (800, prose(rng, 20_000)),
        *[(801, "a much repeated row")] * 50,
    ]
    rows += [(doc_id, prose(rng, rng.randrange(600))) for doc_id in range(100)]
    packed_df = pack_pieces(build_training_pieces(documents(spark, rows)), 1024)
    pieces = collect_sorted_rows(packed_df)
    expected = list(reference_chunks(rows, get_tokenizer_path(), 1024))
    assert_same_rows([(*piece[:4], piece[5]) for piece in pieces], expected)

    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "token_ids")
    )
    assert list(sequences) == list(range(len(sequences)))
    for *_, checksum, ids, sequence_id, offset in pieces:
        assert sequences[sequence_id][4 * offset :].startswith(ids)
        assert checksum == zlib.crc32(ids)
    assert len({piece[-2:] for piece in pieces}) == len(pieces)
    sequence_lengths = sorted(len(ids) // 4 for ids in sequences.values())
    assert sequence_lengths == reference_best_fit([piece[3] for piece in pieces], 1024)
    assert (
        collect_sorted_rows(
            pack_pieces(build_training_pieces(documents(spark, rows[::-1], 5)), 1024)
        )
        == pieces
    )


def test_stored_token_ids_are_read_only_once(spark, plan_of):
    pieces = spark.range(1, 9).selectExpr(
        "id AS length", "binary(repeat('abcd', id)) AS token_ids"
    )
    scans = [
        line
        for line in plan_of(pack_pieces(pieces, 8)).splitlines()
        if "ReadSchema" in line
    ]
    assert sum("token_ids" in scan for scan in scans) == 1


def test_preserves_extra_columns(spark):
    docs = documents(spark, [(1,), (2,)])
    packed_df = pack_pieces(docs.withColumn("length", docs.doc_id), 3)
    assert collect_sorted_rows(packed_df, "length", "sequence_id", "offset") == [
        (1, 0, 2),
        (2, 0, 0),
    ]
    packing_columns = ("length", "sequence_id", "offset")
    assert sorted(packed_df.drop(*packing_columns).collect()) == sorted(
        docs.drop(*packing_columns).collect()
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces have no length from 1 to 8"):
        pack_pieces(make_df(spark, "length BIGINT", [(8,), (length,)]), 8)


def test_empty_input_returns_no_rows(spark):
    assert pack_pieces(build_training_pieces(documents(spark, [])), 1024).count() == 0
