"""Round-trip tests for sequence packing: unpacking must recover every document's token IDs exactly."""

import os
import random
import zlib
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from firmpulse.llm import queries, tokenizing
from firmpulse.llm.packing import assemble_sequences, pack_documents
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    generate_random_text,
    with_clashing_columns,
)

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    " ",
    " ",
    "　",
    "\x85",
    "'s",
    "'",
    "é",
    "😀",
    "a",
    "7",
    ".",
]
edge_case_texts = st.lists(
    st.sampled_from([*EDGE_CASE_FRAGMENTS, "<|endoftext|>"]) | st.text(max_size=3)
).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.default_tokenizer_file())


@pytest.fixture(scope="module")
def encoder():
    return tokenizing.Encoder(Path(queries.default_tokenizer_file()).read_text("utf-8"))


def get_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_texts(encoder, texts):
    ids, end_offsets = encoder.encode(pa.array(texts, pa.string()))
    return [text_ids.tolist() for text_ids in np.split(ids, end_offsets)[:-1]]


def unpack_documents(pieces, sequence_tokens):
    """Reassemble documents from packed pieces, asserting that the pieces fill the sequences without gaps."""
    position, docs = 0, []
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert divmod(position, sequence_tokens) == (piece.sequence_id, piece.offset)
        assert 0 < piece.length == len(piece.ids) // 4 <= sequence_tokens - piece.offset
        if piece.start == 0:
            docs.append((piece.doc_id, piece.doc_tokens, []))
        assert len(docs[-1][2]) == piece.start
        docs[-1][2].extend(np.frombuffer(piece.ids, "<u4").tolist())
        position += piece.length
    return sort_rows(docs)


@settings(deadline=None, max_examples=400)
@given(st.lists(edge_case_texts | st.none(), min_size=1, max_size=4))
def test_cached_encoder_matches_reference_tokenizer(tokenizer, encoder, texts):
    assert encode_texts(encoder, texts) == [
        get_token_ids(tokenizer, text) for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(tokenizer, encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 500)
    for seed in range(8):
        text = generate_random_text(random.Random(seed), 200, 300)
        assert encode_texts(encoder, [text]) == [get_token_ids(tokenizer, text)]


@pytest.mark.parametrize("file_name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_edge_case_rows_round_trip(spark, file_name):
    rng = random.Random(5)
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], file_name)
    rows = [(i, generate_random_text(rng, rng.randrange(90))) for i in range(50)] + [
        (50, generate_random_text(rng, 100_000))
    ]
    rows += [
        (60, None),
        (61, ""),
        (62, "twice"),
        (62, "twice"),
        (None, "a <|endoftext|> b 😀"),
    ]
    pieces = pack_documents(
        with_clashing_columns(make_documents_df(spark, rows)), tokenizer_path, 64
    ).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [(doc_id, [*get_token_ids(tokenizer, text), 0]) for doc_id, text in rows]
    assert unpack_documents(pieces, 64) == sort_rows(
        (doc_id, len(ids), ids) for doc_id, ids in expected
    )


@pytest.mark.parametrize("n_words, last_size", [(10, 8), (11, 4)])
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, n_words, last_size
):
    pieces_df = pack_documents(
        make_documents_df(spark, [(1, " a" * n_words)]),
        queries.default_tokenizer_file(),
        8,
    )
    first, last = sorted(assemble_sequences(pieces_df, 8).collect())
    assert np.frombuffer(first.ids, "<u4").tolist() == [257] * 8
    assert (
        np.frombuffer(last.ids, "<u4").tolist()
        == ([257] * (n_words - 8) + [0] * 8)[:last_size]
    )
    assert [tuple(boundary) for boundary in last.boundaries] == [(0, 1, 8, n_words - 7)]


def test_handles_empty_input(spark):
    assert (
        pack_documents(
            make_documents_df(spark, []), queries.default_tokenizer_file()
        ).count()
        == 0
    )


def test_sample_corpus_checksums_match_reference_tokenizer(spark, data_dir, tokenizer):
    texts = dict(
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    for doc_id, pieces in groupby(
        sorted(queries.packed_pieces(spark, data_dir).collect()),
        lambda piece: piece.doc_id,
    ):
        ids = np.array([*get_token_ids(tokenizer, texts.pop(doc_id)), 0], "<u4")
        position = 0
        for piece in pieces:
            assert (piece.start, piece.doc_tokens) == (position, len(ids))
            position += piece.length
            assert piece.ids_crc32 == zlib.crc32(ids[piece.start : position].tobytes())
        assert position == len(ids)
    assert not texts
