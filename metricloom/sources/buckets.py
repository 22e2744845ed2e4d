"""A large bucketed Parquet table that supports key lookups without shuffling the table."""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from math import ceil
from operator import methodcaller
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.operators import layout
from metricloom.sources.catalog import to_sql_literal
from metricloom.sources.folders import Folder
from metricloom.sources.results import run_concurrently
from metricloom.sources.schemas import Schema, to_ddl, validate_schema
from metricloom.sources.tables import RETAINED_VERSIONS, LAYERS, Bookmark


class _TableState(NamedTuple):
    """The last committed label, state file version, and total layers written per partition."""

    label: str
    version: int
    buckets: int
    written: Mapping[int, int]


@dataclass(frozen=True)
class BucketedTable:
    """A table hashed into ``buckets`` by ``keys``. The first key must be a numeric id.

    The table is partitioned by day if ``by_day`` is set, and by bucket otherwise. Each write
    appends a layer to the affected partitions without reading them. A partition that has ``LAYERS``
    layers is first compacted into one by ``combine``, bucket by bucket. A key therefore spans at
    most ``LAYERS`` files, each sorted by id. Layer directories are reused after twice that many
    layers, which bounds storage.

    The default is one bucket per core. If ``buckets`` specifies a different count, or the cluster
    has grown fourfold, the next write rebuckets the whole table.

    Spark only gets bucketing metadata from its catalog, so the files are registered as an
    external table in the session's current database while they are in use.
    """

    folder: Folder
    schema: Schema
    keys: Sequence[str]
    buckets: int | None = None
    combine: Callable[[DataFrame], DataFrame] = methodcaller("distinct")
    by_day: bool = False

    @contextmanager
    def matching(self, probe_df: DataFrame) -> Iterator[DataFrame]:
        """Yield the rows from all layers whose keys appear in the materialized ``probe_df``.

        Only the probe's partitions and id range are scanned. Small key sets are broadcast; larger
        ones are shuffled to match the buckets. The result is only valid inside the context.
        """
        state, id_column = self._state(), self.keys[0]
        agg_exprs = (
            "count(*) AS rows",
            f"min({id_column}) AS low",
            f"max({id_column}) AS up",
        )
        stats = (
            probe_df.groupBy(F.expr(self._part(state)))
            .agg(*map(F.expr, agg_exprs))
            .collect()
        )
        min_id = min((row.low for row in stats), default=0)
        max_id = max((row.up for row in stats), default=0)
        can_broadcast = sum(row.rows for row in stats) <= layout.BROADCAST_ROWS
        keys_df = probe_df.select(*self.keys).hint(
            "broadcast" if can_broadcast else "merge"
        )
        with self._declared("read", state, [row.part for row in stats]) as table_name:
            df = self.folder.spark.table(table_name).filter(
                F.col(id_column).between(min_id, max_id)
            )
            yield df.join(keys_df, list(self.keys), "left_semi").select(*self.schema)

    def add(
        self, label: str, rows: DataFrame, meanwhile: Callable[[], None] = lambda: None
    ) -> None:
        """Append materialized rows, unless this label or a later one is already committed.

        ``meanwhile`` runs concurrently with the write. The rows are committed only if both succeed.
        """
        state = self._state()
        if label <= state.label:
            return
        validate_schema(rows, self.schema, self.folder.path)
        cores = self.folder.spark.sparkContext.defaultParallelism
        buckets = self.buckets or (
            cores if cores >= 4 * state.buckets else state.buckets
        )
        write = (
            self._write
            if buckets == state.buckets
            else partial(self._deal_anew, buckets)
        )
        counts, _ = run_concurrently(
            self.folder.spark, partial(write, state, rows), meanwhile
        )
        version = state.version % RETAINED_VERSIONS + 1
        self._state_file(version).write_text(
            json.dumps([buckets, list(counts.items())])
        )
        self._bookmark.advance(f"{label}-in-{version}")

    def _write(self, state: _TableState, rows: DataFrame) -> dict[int, int]:
        """Write new layers, not yet visible to readers, and return each partition's layer count."""
        counts = self._layers_so_far(rows, state)
        to_compact = {
            part: count
            for part, count in counts.items()
            if count and count % LAYERS == 0
        }
        to_append = {
            part: count + (part in to_compact) for part, count in counts.items()
        }
        if not to_append:
            return dict(state.written)

        with self._declared("write", state, to_compact) as table_name:
            layers_df = self._placed(
                rows.repartition(state.buckets, *self.keys), state, to_append
            )
            if to_compact:
                compacted_df = self.combine(
                    self.folder.spark.table(table_name).select(*self.schema)
                )
                layers_df = layers_df.union(
                    self._placed(compacted_df, state, to_compact)
                )
            layers_df.write.insertInto(table_name, overwrite=True)
        return {
            **state.written,
            **{part: layer + 1 for part, layer in to_append.items()},
        }

    def _deal_anew(
        self, buckets: int, state: _TableState, rows: DataFrame
    ) -> dict[int, int]:
        """Rebucket the existing and new rows into ``buckets``, compacting every partition."""
        new_state = state._replace(buckets=buckets)
        read_table = self.folder.spark.table
        with self._declared("old", state, state.written) as source:
            all_df = (
                read_table(source).select(*self.schema).union(rows.select(*self.schema))
            )
            counts = self._layers_so_far(all_df, new_state)
            layers = {
                part: ceil(count / LAYERS) * LAYERS for part, count in counts.items()
            }
            if layers:
                rebucketed_df = self.combine(all_df.repartition(buckets, *self.keys))
                with self._declared("write", new_state, []) as target:
                    self._placed(rebucketed_df, new_state, layers).write.insertInto(
                        target, overwrite=True
                    )
        return {part: layer + 1 for part, layer in layers.items()}

    def _layers_so_far(self, rows: DataFrame, state: _TableState) -> dict[int, int]:
        affected_parts = rows.selectExpr(self._part(state)).distinct().collect()
        return {part: state.written.get(part, 0) for (part,) in affected_parts}

    def _placed(
        self, rows: DataFrame, state: _TableState, layers: Mapping[int, int]
    ) -> DataFrame:
        """Add the ``part`` and ``layer`` slot columns, given each partition's layer number."""
        parts_by_slot = defaultdict(list)
        for part, layer in layers.items():
            parts_by_slot[_get_layer_slot(layer)].append(str(part))
        cases = (
            f"WHEN part IN ({', '.join(parts)}) THEN {slot}"
            for slot, parts in parts_by_slot.items()
        )
        df = rows.selectExpr(*self.schema, self._part(state))
        return df.selectExpr(
            *self.schema, f"CASE {' '.join(cases)} END AS layer", "part"
        )

    @contextmanager
    def _declared(
        self, purpose: str, state: _TableState, parts: Iterable[int]
    ) -> Iterator[str]:
        """Register an external table over the active layers of ``parts`` and yield its name.

        The table is dropped on exit, which leaves its files in place.
        """
        sql = self.folder.spark.sql
        keys = ", ".join(self.keys)
        table_name = (
            f"metricloom_{purpose}_{sha256(self.folder.path.encode()).hexdigest()[:24]}"
        )
        partition_specs = [
            f"PARTITION (layer = {_get_layer_slot(layer)}, part = '{part}')"
            for part in parts
            if (count := state.written.get(part))
            for layer in range((count - 1) // LAYERS * LAYERS, count)
        ]
        sql(f"DROP TABLE IF EXISTS {table_name}")
        sql(
            f"""CREATE EXTERNAL TABLE {table_name} ({to_ddl(self.schema)}, layer int, part int)
                USING parquet OPTIONS (partitionOverwriteMode 'dynamic')
                PARTITIONED BY (layer, part)
                CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {state.buckets} BUCKETS
                LOCATION {to_sql_literal(self.folder.create().absolute())}"""
        )
        try:
            if partition_specs:
                sql(f"ALTER TABLE {table_name} ADD {' '.join(partition_specs)}")
            yield table_name
        finally:
            sql(f"DROP TABLE {table_name}")

    def _part(self, state: _TableState) -> str:
        bucket_expr = f"pmod(hash({', '.join(self.keys)}), {state.buckets})"
        return f"{'unix_date(event_date)' if self.by_day else bucket_expr} AS part"

    def _state(self) -> _TableState:
        label, _, version = (self._bookmark.read() or "0").rpartition("-in-")
        if not label:
            cores = self.folder.spark.sparkContext.defaultParallelism
            return _TableState(label, 0, self.buckets or cores, {})
        buckets, counts = json.loads(self._state_file(int(version)).read_text())
        return _TableState(label, int(version), buckets, dict(counts))

    def _state_file(self, version: int) -> Folder:
        return self.folder / "_state" / f"{version}.json"

    @property
    def _bookmark(self) -> Bookmark:
        return Bookmark(self.folder / "_current")


def _get_layer_slot(layer: int) -> int:
    return layer % (2 * LAYERS)
