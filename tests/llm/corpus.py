"""Synthetic test data and reference implementations for the corpus operator tests."""

import random
import re
from collections import Counter
from hashlib import sha256
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    },
    "pages": {"page_id": pa.int64(), "html": pa.string(), "url": pa.string()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "embeddings": {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    },
    "conversations": {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    },
}

# Column names the operators use themselves. Added to every test table to expose name collisions.
CONFLICTING_COLUMNS = """key item count score kept spans shard slot lane row order block bucket token position
    n_words notices licenses token_ids decoded part speaker fingerprint content own salt grade
    runs collapsed group term value rank"""

# Null, empty and wordless texts, multibyte characters, and null, negative or duplicate IDs.
EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t?!"),
    (-9004, "Ünïcödé 😀 words and\x00more 漢字"),
    (
        None,
        "a text that has no id at all, and is long enough to fill a window of any operator",
    ),
    (
        9005,
        "a row that is stored twice, and is long enough to fill a window of any operator",
    ),
    (
        9005,
        "a row that is stored twice, and is long enough to fill a window of any operator",
    ),
    (9005, "another text under the same id"),
]


def write_tables(folder, **rows) -> str:
    """Write each table to Parquet with the conflicting columns added. Omitted tables are empty."""
    for name, column_types in SCHEMAS.items():
        records = [dict(zip(column_types, row)) for row in rows.get(name, [])]
        table = pa.Table.from_pylist(records, pa.schema(column_types))
        for column in CONFLICTING_COLUMNS.split():
            table = table.append_column(column, pa.repeat("extra", len(table)))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def generate_text(seed: int, num_words: int) -> str:
    """Generate `num_words` synthetic words in a sequence specific to the seed."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu ha je ki lo mu na pe ri so tu vé wö".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def replace_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace `num_replacements` randomly chosen words with random tokens."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    lowercased = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def sha256_digest(value: str | bytes) -> str:
    """Return the SHA-256 hex digest of the value, encoding strings as UTF-8."""
    return sha256(value.encode() if isinstance(value, str) else value).hexdigest()


def to_row_counts(df, *columns: str) -> Counter:
    """Count the occurrences of each row, selecting only `columns` if given."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def brute_force_components(ids: list, are_linked) -> Counter:
    """Find connected components by calling `are_linked` on every pair of row indices.

    Return a Counter of (ID, degree, minimum ID in the component) tuples, one per row.
    """
    degrees = Counter()
    components = [{row} for row in range(len(ids))]
    for a, b in combinations(range(len(ids)), 2):
        if are_linked(a, b):
            degrees.update((a, b))
            if components[a] is not components[b]:
                for row in (merged := components[a] | components[b]):
                    components[row] = merged
    member_ids = [
        [ids[row] for row in members if ids[row] is not None] for members in components
    ]
    return Counter(
        (ids[row], degrees[row], min(member_ids[row], default=None))
        for row in range(len(ids))
    )


def get_physical_plan(df) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
