"""Tests for sharding with jump consistent hashing."""

import random
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from metricloom.llm import sharding
from metricloom.llm.kernels.jump import jump_hash
from metricloom.llm.queries import shard_assignment
from metricloom.llm.sharding import assign_shards, find_rows_to_reshard, write_shards
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, to_row_counts, generate_text


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 8, 1000, 2**31 - 1])
def test_vectorized_jump_hash_matches_scalar_reference(shards):
    keys = [0, -1, *(random.Random(n).randrange(-(2**63), 2**63) for n in range(300))]
    assert jump_hash(pa.array(keys), shards).to_pylist() == [
        reference_jump_hash(k, shards) for k in keys
    ]


def test_slots_are_contiguous_and_rows_move_only_to_new_shard(spark, corpus):
    documents = [(n, "the same text") for n in range(4000)]
    documents += [*EDGE_CASE_DOCUMENTS, (-1, generate_text(1, 10**5))]
    rows = shard_assignment(spark, corpus(documents=documents)).collect()

    encoded = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    expected = Counter(
        (doc_id, len(text) + 1, zlib.crc32(text), "key") for doc_id, text in encoded
    )
    assert Counter(row[:4] for row in rows) == expected
    for shard in range(8):
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots == list(range(len(slots))) and 400 < len(slots) < 600
    assert len({row.shard for row in rows if row.doc_id == 9005}) == 1
    moved_counts = Counter(
        row.grown_shard for row in rows if row.grown_shard != row.shard
    )
    assert list(moved_counts) == [8] and 350 < moved_counts[8] < 550


def test_assignment_is_independent_of_row_order_and_preserves_columns(frame):
    documents = frame([(n % 40, generate_text(n, 3)) for n in range(200)])
    assigned_df = assign_shards(documents, 3, lanes=4)
    assert to_row_counts(assigned_df) == to_row_counts(
        assign_shards(documents.repartition(5), 3, lanes=4)
    )
    assert to_row_counts(assigned_df.drop("shard", "slot")) == to_row_counts(
        documents.drop("shard", "slot")
    )


def test_exact_duplicates_are_spread_across_partitions_without_changing_slots(
    frame, monkeypatch
):
    rows = [
        *((n, generate_text(n, 3)) for n in range(300)),
        *EDGE_CASE_DOCUMENTS,
        *[(None, "again")] * 3000,
    ]
    documents = frame(rows).selectExpr("*", "map('kind', 1) AS tags")
    columns = "doc_id", "text", "count", "shard", "slot"
    baseline = to_row_counts(assign_shards(documents, 2, lanes=8), *columns)

    monkeypatch.setattr(sharding, "SPARE_ROWS", 100)
    assigned_df = assign_shards(documents, 2, lanes=8)
    assert to_row_counts(assigned_df, *columns) == baseline and len(baseline) == len(
        rows
    )
    partition_slots = assigned_df.selectExpr("spark_partition_id()", "slot").collect()
    assert (
        max(Counter(partition_id for partition_id, _ in partition_slots).values())
        < 1000
    )


def test_adding_shards_moves_proportional_share_of_rows(spark):
    moved_counts = to_row_counts(
        find_rows_to_reshard(spark.range(20_000), 10, 12, key="id"), "new_shard"
    )
    assert set(moved_counts) == {
        (10,),
        (11,),
    } and moved_counts.total() == pytest.approx(20_000 / 6, rel=0.1)


def test_written_parts_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(300), 2, key="id"), str(tmp_path / "shards"), 50
    )
    (file,) = (tmp_path / "shards/shard=1/part=1").glob("*.parquet")
    assert pq.read_table(file)["slot"].to_pylist() == list(range(50, 100))


def test_empty_input_returns_no_rows(spark, corpus):
    assert shard_assignment(spark, corpus()).collect() == []
