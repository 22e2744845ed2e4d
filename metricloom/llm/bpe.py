"""Encode and decode text with a byte-level BPE vocabulary.

Each partition opens an in-process DuckDB database that holds the merge table. A recursive query
merges each word's tokens until no merge applies, and an ordered aggregation decodes them. There
is no shuffle and tasks are stateless, so a failed task can simply be retried.
"""

import base64
import os
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.llm.frames import ARROW_BATCH_BYTES, limit_arrow_batches, require
from metricloom.llm.kernels import arrays
from metricloom.llm.kernels.byte_pairs import (
    MAX_SQL_WORD_LENGTH,
    UNASSIGNED,
    Codec,
    build_merge_table,
)

RANK_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for this vocabulary: splits text into words that are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class Tokenizer:
    """Token ranks, which also serve as token ids, and the pre-tokenization pattern.

    Like standard BPE patterns, the pattern must have no capturing group and must start a new word
    at a space that follows a visible character.
    """

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        has_all_bytes = all(bytes([byte]) in self.ranks for byte in range(256))
        require(has_all_bytes, "a byte-level vocabulary needs a token for every byte")

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> "Tokenizer":
        """Load a file of base64 tokens and their ranks, by default ``$TOKENIZER_DIR/RANK_FILE``."""
        rank_file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], RANK_FILE)
        entries = (line.split() for line in rank_file.read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    @cached_property
    def merges(self) -> pa.Table:
        """The merge table derived from the token ranks."""
        return build_merge_table(self.ranks)


def encode(
    documents_df: DataFrame,
    tokenizer: Tokenizer,
    and_decode: bool = False,
    max_sql_word_length: int | None = MAX_SQL_WORD_LENGTH,
) -> DataFrame:
    """Add ``token_ids`` for each ``text``; with ``and_decode``, also add the ``decoded`` bytes.

    The SQL query is quadratic in word length, so words over ``max_sql_word_length`` bytes use a
    heap-based merge that yields the same ids. Pass ``None`` to encode every word in SQL.

    Special tokens are treated as ordinary text. Null and empty texts yield no tokens, long texts
    are not truncated, and invalid UTF-8 becomes U+FFFD. Among pairs of equal rank, the leftmost
    merges first. Rows are encoded independently, including duplicates, and empty input gives empty
    output. Other columns pass through unless an output column has the same name.
    """
    open_codec = _broadcast_tokenizer(
        documents_df, tokenizer, longest_queried_word=max_sql_word_length
    )
    fields = {"token_ids": "array<int>"} | ({"decoded": "binary"} if and_decode else {})

    @F.arrow_udf(", ".join(f"{name} {dtype}" for name, dtype in fields.items()))
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with open_codec() as codec:
            for token_ids in map(
                codec.encode, arrays.iter_text_chunks(batches, ARROW_BATCH_BYTES)
            ):
                decoded = {"decoded": codec.decode(token_ids)} if and_decode else {}
                yield arrays.as_struct(token_ids=token_ids, **decoded)

    encoded_df = documents_df.withColumn(
        "token_ids", encode_texts(F.make_valid_utf8("text"))
    )
    return encoded_df.withColumns({name: F.col(f"token_ids.{name}") for name in fields})


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add the ``decoded`` bytes of each row's ``token_ids``.

    A null or empty list decodes to empty bytes, and a list with a null or unknown id decodes to
    null. Rows and other columns are handled as in ``encode``.
    """
    open_codec = _broadcast_tokenizer(encoded_df, tokenizer)

    @F.arrow_udf("binary")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with open_codec() as codec:
            yield from map(codec.decode, arrays.iter_list_chunks(batches))

    return encoded_df.withColumn("decoded", decode_ids("token_ids"))


@cache
def too_new_characters() -> str:
    """Return a character class of code points assigned in ``regex`` but not yet in tiktoken.

    The two use different Unicode versions and would split words with these characters differently.
    """
    import tiktoken

    ranks = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        "", pat_str=r"\p{Cn}", mergeable_ranks=ranks, special_tokens={}
    )
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    assigned_chars = regex.sub(r"\p{C}+", "", all_chars)
    unknown_chars = probe.decode(probe.encode_ordinary(assigned_chars + UNASSIGNED))
    starts, lengths = arrays.runs(
        np.array([ord(char) - index for index, char in enumerate(unknown_chars)])
    )
    char_ranges = (
        f"{unknown_chars[start]}-{unknown_chars[start + n - 1]}"
        for start, n in zip(starts, lengths)
    )
    return f"[{''.join(char_ranges)}]"


def _broadcast_tokenizer(
    df: DataFrame, tokenizer: Tokenizer, **options
) -> Callable[[], Codec]:
    """Broadcast the fixed-size vocabulary so that executors do not need access to its file."""
    limit_arrow_batches(df)
    codec_args = (
        tokenizer.ranks,
        tokenizer.merges,
        tokenizer.pattern,
        too_new_characters(),
    )
    broadcast_args = df.sparkSession.sparkContext.broadcast(codec_args)
    return lambda: Codec(*broadcast_args.value, **options)
