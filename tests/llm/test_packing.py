"""Tests that sequence packing round-trips exactly and that its splits match the brute-force optimum."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scoreloom.llm import queries
from scoreloom.llm.corpus import resolve_tokenizer_path
from scoreloom.llm.id_ranges import partition_by_id_range
from scoreloom.llm.packing import (
    PackingConfig,
    assemble_sequences,
    find_optimal_splits,
    pack_documents,
)
from tests.comparing import assert_same_table, make_df
from tests.llm.texts import documents, prose

# Synthetic tokenizer edge cases: special tokens, unusual whitespace, isolated combining marks and a very long word.
EDGE_CASE_TEXTS = [
    "<|endoftext|> a<|startoftext|>b",
    "ΟΔΟΣ \u0301e\xa0İ\u2003x\x1cy 's 12.5% 😀。",
    "x" * 3000,
    "",
    None,
    " \n",
]


@given(
    st.lists(st.tuples(st.integers(1, 6), st.integers(0, 9)), min_size=1, max_size=9),
    st.sets(st.integers(1, 5)),
)
def test_optimal_splits_minimize_cost(segments, short_lengths):
    positions = [0, *accumulate(length for length, _ in segments)]
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in segments)]))

    def compute_padding(length: int) -> float:
        return 0 if length in short_lengths else 6 - length if length <= 6 else np.inf

    def compute_cost(splits) -> float:
        return sum(
            compute_padding(end - start) + penalties[end]
            for start, end in pairwise(splits)
        )

    candidates = (
        inner_splits
        for size in range(len(segments))
        for inner_splits in combinations(positions[1:-1], size)
    )
    min_cost = min(
        compute_cost([0, *inner_splits, positions[-1]]) for inner_splits in candidates
    )
    assert (
        compute_cost(
            find_optimal_splits(
                positions, list(penalties.values()), 6, sorted(short_lengths)
            )
        )
        == min_cost
    )


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_sequences_preserve_all_tokens_in_order_regardless_of_partitioning(
    spark, vocabulary
):
    path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    config = PackingConfig(1, 256, stretch_bytes=4000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(seed, 5 * seed) for seed in range(60)),
        prose(99, 30_000),
    ]
    rows = [
        (None, "no id"),
        (-3, "twice."),
        (-3, "twice."),
        *((i**9, text) for i, text in enumerate(texts)),
    ]
    packed_df = pack_documents(documents(spark, rows), path, config)
    sequences = (
        assemble_sequences(packed_df, config, pad_id=7).orderBy("sequence_id").collect()
    )

    padded_ids = [np.frombuffer(row.token_ids, "<u4").tolist() for row in sequences]
    assert all(
        ids[row.n_tokens :] == [7] * (256 - row.n_tokens)
        for ids, row in zip(padded_ids, sequences)
    )
    tokenizer = Tokenizer.from_file(path)
    expected = [
        token
        for _, text in rows
        for token in (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1)
    ]
    assert [
        token
        for ids, row in zip(padded_ids, sequences)
        for token in ids[: row.n_tokens]
    ] == expected
    assert_same_table(
        pack_documents(documents(spark, rows[::-1]).coalesce(1), path, config),
        packed_df,
    )


@pytest.mark.parametrize("crowded_ids", [(None, 30), (2**62 + 1, 2**62 + 3)])
def test_splits_skewed_ids_and_duplicate_rows_across_ordered_ranges(spark, crowded_ids):
    skewed_id, duplicate_row_id = crowded_ids
    rows = [
        (doc_id, prose(doc_id, 10)) for doc_id in (*range(60), *range(2**62, 2**62 + 5))
    ]
    rows += [
        *((skewed_id, prose(seed, 10)) for seed in range(300)),
        *[(duplicate_row_id, prose(0, 10))] * 301,
    ]
    actual = sorted(
        partition_by_id_range(
            make_df(spark, rows, "id long, text string"), 1000
        ).collect(),
        key=lambda row: row.range,
    )
    expanded_rows = [(row.id, row.text) for row in actual for _ in range(row.copies)]
    range_sizes = Counter()
    for row in actual:
        range_sizes[row.range] += row.copies * len(row.text)
    assert Counter(expanded_rows) == Counter(rows) and max(range_sizes.values()) < 3000
    ids = [-1 if doc_id is None else doc_id for doc_id, _ in expanded_rows]
    assert ids == sorted(ids)


def test_packs_all_duplicate_rows_deterministically_regardless_of_partitioning(spark):
    rows = [(1, "a."), *[(2, "b c d.")] * 2000, (3, "e.")]
    config = PackingConfig(1, 64, stretch_bytes=2000)
    packed_df = pack_documents(documents(spark, rows), resolve_tokenizer_path(), config)
    assert dict(packed_df.groupBy("doc_id").sum("length").collect()) == {
        1: 3,
        2: 5 * 2000,
        3: 3,
    }
    assert (
        packed_df.groupBy("sequence_id", "offset").count().filter("count > 1").isEmpty()
    )
    assert_same_table(
        pack_documents(
            documents(spark, rows[::-1]).coalesce(1), resolve_tokenizer_path(), config
        ),
        packed_df,
    )


def test_splits_at_sentence_boundaries_and_prefers_document_boundaries(spark):
    rows = [(1, "a b c. d e f."), (2, "g. h i j. k l m. n o p.")]
    packed_df = pack_documents(
        documents(spark, rows),
        resolve_tokenizer_path(),
        PackingConfig(1, window=11, sentence_penalty=4),
    )
    actual = (
        packed_df.orderBy("doc_id", "start")
        .select("doc_id", "start", "length", "offset")
        .collect()
    )
    assert actual == [(1, 0, 9, 0), (2, 0, 10, 0), (2, 10, 5, 0)]
    assert pack_documents(
        documents(spark, []), resolve_tokenizer_path(), PackingConfig(1)
    ).isEmpty()


def test_skips_padding_for_configured_short_lengths(spark):
    config = PackingConfig(1, window=8, short_lengths=(1, 2, 4))
    packed_df = pack_documents(
        documents(spark, [(1, "a b."), (2, "c d e f g.")]),
        resolve_tokenizer_path(),
        config,
    )
    sequences = assemble_sequences(packed_df, config).orderBy("sequence_id").collect()
    assert [(row.n_tokens, len(row.token_ids) // 4) for row in sequences] == [
        (4, 4),
        (7, 8),
    ]
    with pytest.raises(ValueError, match="short lengths"):
        PackingConfig(1, window=8, short_lengths=(16,))


def test_query_packs_every_token_with_low_padding_overhead(spark, tiny_dir):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    docs = pq.read_table(f"{tiny_dir}/documents.parquet").to_pylist()
    tokens_by_doc = {
        doc["doc_id"]: [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 1]
        for doc in docs
    }
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in (
        queries.packed_pieces(spark, tiny_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.offset) == (
            doc_offsets[piece.doc_id],
            sequence_lengths[piece.sequence_id],
        )
        assert piece.doc_tokens == len(token_ids)
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.start :][: piece.length], "<u4").tobytes()
        )
        doc_offsets[piece.doc_id] += piece.length
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    total_padded_length = sum(
        length if length.bit_count() == 1 else 2048
        for length in sequence_lengths.values()
    )
    assert (
        max(sequence_lengths.values()) <= 2048
        and sum(sequence_lengths.values()) > 0.98 * total_padded_length
    )
