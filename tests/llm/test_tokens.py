"""Tests for token counting and sequence packing, using the upstream tokenizer libraries as the reference."""

import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from roadledger.llm import queries, tokenizer
from roadledger.llm.packing import pack_sequences, explode_sequences
from roadledger.llm.token_counts import count_tokens
from roadledger.llm.tokenizer import CachingEncoder, Vocabulary
from roadledger.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, rows

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u1680\u2003\u2028\u3000aZs1'.,!<|>_éΣİ\u0301😀漢",
    "'ll",
    "<|endoftext|>",
]


@cache
def library(name: str):
    content = Vocabulary.read(name).content
    if name == PIECES:
        return SentencePieceProcessor(model_proto=content).encode
    hf_tokenizer = Tokenizer.from_buffer(content)
    return lambda text: hf_tokenizer.encode(text, add_special_tokens=False).ids


@cache
def encoder(name: str) -> CachingEncoder:
    return CachingEncoder(Vocabulary.read(name))


def encode_texts(name: str, texts: list) -> list[list[int]]:
    token_ids, bounds = encoder(name).encode(pa.array(texts, pa.string()))
    return [token_ids[start:end].tolist() for start, end in pairwise(bounds)]


@pytest.mark.parametrize("name", [BYTES, WORDS, PIECES])
@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=5)
)
def test_pre_tokenization_preserves_token_ids(name, texts):
    assert encode_texts(name, texts) == list(map(library(name), texts))


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_pre_tokenization_splits_at_words_and_punctuation(name):
    pre_tokens = encoder(name).pre_tokens(pa.array(["It's  so, no"]))
    assert pre_tokens.strings().to_pylist() == ["It", "'s", "  so", ",", " no"]


def test_encoding_is_correct_after_full_cache_resets(monkeypatch):
    monkeypatch.setattr(tokenizer, "CACHED_PRE_TOKENS", 50)
    for text in (generate_text(seed, 100, vocabulary=300) for seed in range(4)):
        assert encode_texts(BYTES, [text]) == [library(BYTES)(text)]


@pytest.mark.parametrize(
    ("name", "table_size"), [(BYTES, 0), (BYTES, 100), (PIECES, 100)]
)
def test_counts_tokens_in_edge_case_texts(spark, name, table_size):
    texts = [
        *EDGE_CASE_TEXTS,
        "a <|endoftext|> b",
        "a <|endoftext|> b",
        generate_text(1, 150_000),
        "z" * 5000,
    ]
    doc_ids = [None, *range(1, len(texts) - 1), 1]
    docs_df = documents(spark, texts, doc_ids).withColumn("N_Tokens", F.lit("old"))
    counts_df = count_tokens(
        docs_df, Vocabulary.read(name), table_size, carry=["doc_id", "N_Tokens"]
    )
    assert counts_df.columns == ["doc_id", "n_bytes", "n_tokens"]
    texts = [text or "" for text in texts]
    expected = [
        (doc_id, len(text.encode()), len(library(name)(text)))
        for doc_id, text in zip(doc_ids, texts)
    ]
    assert sorted(rows(counts_df), key=str) == sorted(expected, key=str)


def test_counts_sample_tokens_without_shuffle(spark, sample_dir):
    counts_df = queries.token_counts(spark, sample_dir)
    docs = rows(read_table(spark, sample_dir, "documents").select("doc_id", "text"))
    expected_counts = [len(library(BYTES)(text)) for _, text in docs]
    assert rows(counts_df) == [
        (doc[0], len(doc[1].encode()), n, n > 512)
        for doc, n in zip(docs, expected_counts)
    ]
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()


def assert_round_trip(pieces: list, texts: dict, capacity: int) -> list[int]:
    """Assert that every token is in exactly one piece and no sequence has gaps. Return the sequence lengths."""
    pieces_by_doc = defaultdict(list)
    spans_by_sequence = defaultdict(list)
    for piece in pieces:
        pieces_by_doc[piece.doc_id].append(piece)
        spans_by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    assert pieces_by_doc.keys() == texts.keys()
    for doc_id, doc_pieces in pieces_by_doc.items():
        token_ids = np.array([*library(WORDS)(texts[doc_id] or ""), 2], "<u4")
        position = 0
        for piece in sorted(doc_pieces, key=lambda piece: piece.start):
            assert (piece.start, piece.doc_tokens) == (
                position,
                len(token_ids),
            ) and piece.length > 0
            assert piece.ids_crc32 == zlib.crc32(
                token_ids[position : position + piece.length]
            )
            position += piece.length
        assert position == len(token_ids)
    sequence_lengths = []
    for sequence_spans in spans_by_sequence.values():
        offsets, lengths = zip(*sorted(sequence_spans))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
        sequence_lengths.append(sum(lengths))
    return sequence_lengths


def test_packs_sample_with_little_padding(spark, sample_dir):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    sequence_lengths = assert_round_trip(
        queries.packed_pieces(spark, sample_dir).collect(), texts, 4096
    )
    assert sum(sequence_lengths) / (4096 * len(sequence_lengths)) > 0.97


@pytest.mark.parametrize(("capacity", "slack"), [(1, 0), (64, 0), (64, 4), (64, 64)])
def test_packs_edge_case_texts_into_harmonic_size_classes(spark, capacity, slack):
    texts = [
        *EDGE_CASE_TEXTS,
        *("a " * length for length in [*range(70), *range(70), 127, 128]),
        generate_text(1, 3000),
    ]
    doc_ids = [None, *range(1, len(texts))]
    docs_df = documents(spark, texts, doc_ids).withColumn("ids", F.lit(0)).coalesce(2)
    sequences_df = pack_sequences(docs_df, Vocabulary.read(WORDS), 2, capacity, slack)
    assert_round_trip(
        explode_sequences(sequences_df).collect(), dict(zip(doc_ids, texts)), capacity
    )
    for sequence in sequences_df.filter("size_class IS NOT NULL").collect():
        assert [capacity // piece.length for piece in sequence.pieces] == [
            sequence.size_class
        ] * sequence.size_class
        assert all(
            capacity // sequence.size_class - piece.length <= slack
            for piece in sequence.pieces
        )


def test_packing_preserves_duplicate_rows_and_is_order_independent(spark):
    docs_df = documents(
        spark,
        [generate_text(seed % 20, seed % 20 * 7) for seed in range(60)],
        [seed % 20 for seed in range(60)],
    )
    reordered_dfs = [
        docs_df.repartition(1).sortWithinPartitions(F.rand(seed)) for seed in (1, 2)
    ]
    first_df, second_df = (
        explode_sequences(pack_sequences(df, Vocabulary.read(WORDS), 2, 256))
        for df in reordered_dfs
    )
    assert rows(first_df) == rows(second_df)
    assert first_df.filter("start = 0").count() == 60
