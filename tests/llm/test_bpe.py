"""Tests for byte-level BPE, covering tiktoken parity and encode/decode round trips."""

import random
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken

from metricloom.llm import bpe
from metricloom.llm.kernels.byte_pairs import Codec
from metricloom.llm.queries import read_table, token_round_trip
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_row_counts,
    sha256_digest,
    get_physical_plan,
    generate_text,
)


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.Tokenizer.load()


def build_tiktoken_encoder(tokenizer):
    settings = {"pat_str": tokenizer.pattern, "mergeable_ranks": tokenizer.ranks}
    return tiktoken.Encoding("test", special_tokens={}, **settings).encode_ordinary


def assert_matches_tiktoken(tokenizer, texts, **options):
    unsupported_chars = bpe.too_new_characters()
    with Codec(
        tokenizer.ranks,
        tokenizer.merges,
        tokenizer.pattern,
        unsupported_chars,
        **options,
    ) as codec:
        encoded = codec.encode(pa.array(texts)).to_pylist()
    expected = map(build_tiktoken_encoder(tokenizer), texts)
    assert [
        text
        for text, ids, expected_ids in zip(texts, encoded, expected)
        if ids != expected_ids
    ] == []


def test_encoding_matches_tiktoken_on_sample_and_edge_cases(
    spark, sample, corpus, tokenizer
):
    synthetic_texts = [
        "It's they'LL  two   spaces \n\n\ttab\r\n\x1c\x85\u2028 12345 ٣½ <|endoftext|> e\u0301  ",
        *("a" * length for length in (3, 7, 128, 129, 20_000)),
        generate_text(1, 3000).replace(" ", ""),
        "=" * 1000 + " " * 1000 + "漢字" * 500,
        generate_text(2, 150_000),
    ]
    sample_rows = (
        read_table(spark, sample, "documents").select("doc_id", "text").collect()
    )
    documents = [*sample_rows, *enumerate(synthetic_texts, 5000), *EDGE_CASE_DOCUMENTS]
    encode = build_tiktoken_encoder(tokenizer)
    expected = Counter(
        (
            doc_id,
            len(ids),
            sha256_digest(" ".join(map(str, ids))),
            sha256_digest(text or ""),
        )
        for doc_id, text in documents
        for ids in [encode(text or "")]
    )
    result_df = token_round_trip(spark, corpus(documents=documents))
    assert to_row_counts(result_df) == expected
    assert "Exchange" not in get_physical_plan(result_df)
    assert get_physical_plan(result_df).count("ArrowEvalPython") == 1


@pytest.mark.parametrize("longest", [None, 0], ids=["all queried", "all from the heap"])
def test_ties_merge_leftmost_pair_with_arbitrary_rank_order(longest):
    rng = random.Random(1)
    merged = {bytes(rng.choices(b"ab", k=rng.randint(2, 5))): None for _ in range(60)}
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([b]) for b in range(256)), *merged])
    }
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 160))) for _ in range(300)]
    assert_matches_tiktoken(bpe.Tokenizer(ranks), texts, longest_queried_word=longest)


def test_pretokenization_matches_tiktoken_across_code_points(tokenizer):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x34000, 16),
    ]
    assert_matches_tiktoken(
        tokenizer, [f"{chr(code_point)}'s" for code_point in code_points]
    )


def test_round_trip_preserves_text_and_other_columns(frame, tokenizer):
    documents_df = frame(EDGE_CASE_DOCUMENTS)
    decoded_df = bpe.decode(bpe.encode(documents_df, tokenizer), tokenizer)
    matching_df = decoded_df.filter("decoded = binary(coalesce(text, ''))")
    assert to_row_counts(matching_df.drop("token_ids", "decoded")) == to_row_counts(
        documents_df.drop("token_ids", "decoded")
    )


def test_unknown_ids_decode_to_null(spark, tokenizer):
    rows = [(0, [64, 65]), (1, None), (2, []), (3, [64, 10**6]), (4, [None])]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "n int, token_ids array<int>"), tokenizer
    )
    assert [row.decoded for row in sorted(decoded_df.collect())] == [
        b"ab",
        b"",
        b"",
        None,
        None,
    ]


def test_empty_input_returns_no_rows_and_null_text_has_no_tokens(spark, corpus):
    assert token_round_trip(spark, corpus()).collect() == []
    result_df = token_round_trip(spark, corpus(documents=[(1, None)]))
    assert to_row_counts(result_df) == Counter(
        [(1, 0, sha256_digest(""), sha256_digest(""))]
    )
