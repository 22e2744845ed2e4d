"""Count similarity links in oversized buckets exactly, without emitting pairs or skewing tasks.

Each group is split into blocks of bounded size. A *tile* compares two blocks as one matrix and
returns one row per item. Two optimizations reduce the number of tiles:

* Near-duplicates share a bucket in most rounds, so each item is assigned a *home* group, identified
  by the smallest frequent leader of its oversized buckets. Each home group is compared once, and
  the buckets contribute only pairs that span home groups.
* Items highly similar to their home group's leader form its *core*. By the triangle inequality
  they are all linked, so links in a core of any size are counted without pairwise comparison.

An item's ``groups`` are its core, its home group and its oversized buckets, in that order. Each
pair is counted in the first group that both items share.
"""

from collections.abc import Callable
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.llm.frames import materialize, with_group_totals
from metricloom.llm.kernels.graphs import NO_GROUP, link_tile
from metricloom.operators.layout import join_lookup, repartition_by_keys

BLOCK_ITEMS = 512
BLOCK_BYTES = 2 << 20
# Minimum fraction of rounds for an item's leader to count as frequent. Rarer leaders are chance
# collisions and would group unrelated items. An item with no frequent leader is its own home group.
_USUAL_SHARE = 1 / 32


def assign_home_groups(
    paired_df: DataFrame, oversized_df: DataFrame | None, rounds: int
) -> DataFrame:
    """Return one row per paired or oversized-bucket item, with ``home`` and per-round ``leaders``."""
    entries_df = paired_df.selectExpr(
        "item", "int(NULL) AS round", "bigint(NULL) AS leader"
    )
    if oversized_df is not None:
        entries_df = entries_df.union(oversized_df.select(entries_df.columns))
    leader_map_sql = "map_from_entries(collect_list(if(leader IS NULL, NULL, struct(round, leader))))"
    item_leaders_df = entries_df.groupBy("item").agg(
        F.expr("sort_array(collect_list(leader)) AS met"),
        F.expr(f"{leader_map_sql} AS known"),
    )
    min_repeats = ceil(rounds * _USUAL_SHARE) - 1
    frequent_leaders_sql = (
        f"filter(met, (leader, place) -> leader = get(met, place + {min_repeats}))"
    )
    leaders_sql = f"transform(sequence(0, {rounds - 1}), round -> coalesce(known[round], {NO_GROUP}))"
    return item_leaders_df.selectExpr(
        "item",
        f"if(size(met) = 0, NULL, coalesce(get({frequent_leaders_sql}, 0), item)) AS home",
        f"if(size(met) = 0, NULL, {leaders_sql}) AS leaders",
    )


def in_same_group(first: str, second: str) -> Column:
    """Check whether ``count_links`` covers a pair, given as two ``assign_home_groups`` structs."""
    same_leader_sql = f"zip_with({first}.leaders, {second}.leaders, (x, y) -> x = y AND x != {NO_GROUP})"
    return F.expr(
        f"coalesce({first}.home = {second}.home OR array_max({same_leader_sql}), false)"
    )


def count_links(
    residents: DataFrame, similarities: Callable, threshold: float, tight: float
) -> DataFrame:
    """Count links between items that share a group, as ``item``, ``partner`` and ``links`` rows."""
    cores_df = materialize(_find_core_members(residents, similarities, tight), "cores")
    residents = residents.join(cores_df, "item", "left")
    core_members_df = residents.filter("core IS NOT NULL").select(
        "item", "core", "copies"
    )
    core_totals_df = with_group_totals(
        core_members_df, ["core"], "item", F.sum("copies").alias("total")
    )

    groups_sql = f"concat(array(coalesce(core, {NO_GROUP}), home), leaders)"
    with_groups_df = residents.selectExpr("*", f"{groups_sql} AS groups")
    memberships_df = (
        with_groups_df.selectExpr("*", "posexplode(groups) AS (round, group)")
        .filter(f"round > 0 AND group != {NO_GROUP}")
        .withColumn("circle", F.expr("if(round = 1, core, home)"))
    )
    tile_links_df = _compare_in_tiles(memberships_df, similarities, threshold)
    return tile_links_df.union(
        core_totals_df.selectExpr("item", "core", "total - copies")
    )


def _find_core_members(
    residents: DataFrame, similarities: Callable, tight: float
) -> DataFrame:
    """Assign a ``core`` to each home leader and its items that meet the ``tight`` threshold."""
    leaders_df = residents.filter("array_contains(leaders, item)")
    members_df = residents.filter("item != home").selectExpr(
        "*", "home AS group", "0 AS circle"
    )
    memberships_df = members_df.union(
        leaders_df.selectExpr("*", "item", "NULL")
    ).selectExpr("*", "0 AS round", "array(group) AS groups")
    matches_df = _compare_in_tiles(memberships_df, similarities, tight).filter(
        "partner < item"
    )
    return matches_df.selectExpr("item", "partner AS core").union(
        residents.filter("item = home").select("item", "home")
    )


def _compare_in_tiles(
    memberships_df: DataFrame, similarities: Callable, threshold: float
) -> DataFrame:
    """Compare each group's members, skipping pairs within its largest subgroup (``circle``) by load.

    Pairs within a subgroup have already been handled. Blocks of the remaining members are numbered
    first in each group, and a tile is generated only if its first block is one of those.
    """
    group_keys = ["round", "group"]
    load = F.expr(f"sum(greatest(1 / {BLOCK_ITEMS}, bytes / {BLOCK_BYTES})) AS load")
    subgroup_loads_df = memberships_df.groupBy(*group_keys, "circle").agg(load)
    group_loads_df = subgroup_loads_df.groupBy(*group_keys).agg(
        F.sum("load").alias("load"),
        F.expr("max(if(circle IS NULL, NULL, struct(load, circle))) AS heaviest"),
    )
    layouts_df = group_loads_df.selectExpr(
        *group_keys,
        "heaviest.circle AS settled",
        "coalesce(ceil(heaviest.load), 0) AS settled_blocks",
        "ceil(load - coalesce(heaviest.load, 0)) AS open_blocks",
    )
    layouts_df = materialize(layouts_df.filter("open_blocks > 0"), "tiles")

    block_sql = """if(circle = settled, open_blocks + pmod(xxhash64(item), settled_blocks),
                  pmod(xxhash64(item), open_blocks))"""
    other_blocks_sql = (
        "sequence(0, open_blocks - 1 + if(block < open_blocks, settled_blocks, 0))"
    )
    tiles_df = (
        join_lookup(memberships_df, layouts_df, group_keys, layouts_df.count())
        .withColumn("block", F.expr(block_sql))
        .withColumn("other", F.explode(F.expr(other_blocks_sql)))
        .selectExpr(
            *group_keys,
            "least(block, other) AS tile_row",
            "greatest(block, other) AS tile_column",
            "block - other AS side",
            "item",
            "copies",
            "groups",
            "content",
        )
    )
    tile_keys = [*group_keys, "tile_row", "tile_column"]
    return (
        repartition_by_keys(tiles_df, tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(
            lambda tile: link_tile(tile, similarities, threshold),
            "item bigint, partner bigint, links bigint",
        )
    )
