"""Tests for tokenization, histogram-based packing plans and sequence packing."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from landfall.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_document_pieces,
    assign_pieces_to_sequences,
    plan_slots,
)
from landfall.llm.tokens import Encoder, default_tokenizer_file
from tests.comparison import assert_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    PROSE,
    create_documents_df,
    assign_doc_ids,
    generate_prose,
    read_document_texts,
)

FRAGMENTS = [
    *"   \n\t'.1é\u00a0\u2003\u3000\x1c\x00",
    "the",
    "'s",
    "日本",
    "—",
    "<|endoftext|>",
]


def load_reference_encoder(path: str):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def ids_of():
    return load_reference_encoder(default_tokenizer_file())


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(default_tokenizer_file())


def encode_all(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    token_ids, offsets = encoder.encode(pa.array(texts))
    return [part.tolist() for part in np.split(token_ids, offsets[1:-1])]


def get_sequence_lengths(slots: list[tuple[int, int, int]]) -> list[int]:
    """Return sorted sequence lengths, asserting (sequence, offset, length) slots are contiguous."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(slots):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return sorted(sequence_lengths.values())


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), min_size=1)
)
def test_deduplicated_word_encoding_matches_reference_tokenizer(encoder, ids_of, texts):
    assert encode_all(encoder, texts) == list(map(ids_of, texts))


def test_encoder_falls_back_to_full_texts_for_other_tokenizer_types():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert encode_all(Encoder(path), [PROSE, ""]) == [
        load_reference_encoder(path)(PROSE),
        [],
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 16), max_size=80))
def test_plan_slots_matches_best_fit_decreasing(lengths):
    slots = [
        (
            first_sequence_id + i // pieces_per_sequence,
            offset + i % pieces_per_sequence * length,
            length,
        )
        for length, _, n_pieces, first_sequence_id, pieces_per_sequence, offset in plan_slots(
            Counter(lengths), 16
        )
        for i in range(n_pieces)
    ]
    assert get_sequence_lengths(slots) == brute_force.best_fit_decreasing(lengths, 16)


def test_plan_size_is_bounded_for_a_trillion_pieces():
    assert (
        len(plan_slots({length: 10**12 // length for length in range(1, 1025)}, 1024))
        < 10_000
    )


def test_plan_slots_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="from 1 to 8"):
        plan_slots({9: 1}, 8)


def test_packing_preserves_all_document_tokens(spark, ids_of):
    boundary_texts = [" a" * n for n in (62, 63, 64, 127, 128)]
    texts = assign_doc_ids(
        [*EDGE_CASE_TEXTS, *boundary_texts, *["same"] * 200, generate_prose(1, 20_000)]
    )
    assigned_df = assign_pieces_to_sequences(
        split_into_pieces(create_documents_df(spark, texts), capacity=64), capacity=64
    )

    pieces_by_doc = defaultdict(list)
    for _, token_ids, doc_ids, lengths in collect_sorted_rows(
        assemble_sequences(assigned_df)
    ):
        assert sum(lengths) <= 64
        for doc_id, piece in zip(
            doc_ids, np.split(np.frombuffer(token_ids, "<u4"), np.cumsum(lengths))
        ):
            pieces_by_doc[doc_id].append(piece.tolist())
    for doc_id, text in texts.items():
        token_ids = [*ids_of(text), 2]
        expected_pieces = [
            token_ids[max(end - 64, 0) : end] for end in range(len(token_ids), 0, -64)
        ]
        assert sorted(pieces_by_doc[doc_id]) == sorted(expected_pieces)


def test_corpus_splitting_and_packing_match_brute_force(spark, odd_dir, ids_of):
    expected = []
    for doc_id, text in read_document_texts(odd_dir).items():
        token_ids = np.array([*ids_of(text), 2], "<u4")
        for piece_index, end in enumerate(reversed(range(len(token_ids), 0, -1024))):
            start = max(end - 1024, 0)
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    zlib.crc32(token_ids[start:end]),
                )
            )
    packed_df = pack_document_pieces(spark, odd_dir)
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)
    expected_lengths = brute_force.best_fit_decreasing(
        [row[3] for row in expected], 1024
    )
    assert (
        get_sequence_lengths(
            collect_sorted_rows(packed_df.select("sequence_id", "offset", "length"))
        )
        == expected_lengths
    )
