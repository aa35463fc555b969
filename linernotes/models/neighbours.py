"""Nearest neighbours of all points among each other, without comparing all pairs.

1. Space is cut into *regions* of about equal, bounded size by a k-d tree. It is grown in levels,
   each subtree in a task from a bounded sample, and holds just two boxes for each region.
2. Every point looks around in its own region, which gives it a radius that holds enough others.
3. It is searched for in each region within a share of that radius, the *reach*.
4. The closest finds of all regions are kept.

A task holds a *zone* of adjacent regions, so most visits move no data. A point is sent once to
each other zone that it reaches, as a *guest*, and only finds as close as those at home come back.

Regions and zones follow from the points and the region size alone. Partitions decide only which
task does the work, never which neighbours are found.

Points are nudged apart by a hash of their id, by far less than any distance that matters, so that
a crowd of identical points is cut into regions like any other.
"""

import itertools
import math
import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linernotes.models.kdtree import (
    query_knn,
    attach_subtrees,
    build_tree,
    find_containing_leaves,
    find_leaves_in_radius,
)
from linernotes.operators.skew import join_lookup
from linernotes.sources.scratch import materialize_with_metrics, stage

# Tasks receive this module's functions whole, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A region holds up to about this many points.
REGION_POINTS = 16_384
TREE_DEPTH = 9
DEFAULT_RADIUS_FACTOR = 0.5

# A task holds a zone of up to this many regions, and as many guests as residents at a time.
_REGIONS_PER_TASK = 16
# Regions are joined only while this many zones remain, to keep several cores busy.
_MIN_ZONES = 16
_BATCH_ROWS = 16_384
_SAMPLES_PER_LEAF = 512
_JITTER_SCALE = 1e-8

# A guest expects its neighbours within ``radius``, and has enough within ``bound`` at ``home``.
_QUERY_SCHEMA = (
    "id string, vector array<double>, home int, zone int, radius double, bound double"
)
_CANDIDATE_SCHEMA = "id string, neighbour_id string, distance double, zone int"
_RESULT_SCHEMA = "id string, neighbour_rank int, neighbour_id string, distance double"


def _jitter() -> Column:
    return (F.xxhash64("id") / 2.0**63 * _JITTER_SCALE).alias("nudge")


def _vectors(points: pa.Table) -> np.ndarray:
    return pc.list_flatten(points["vector"]).to_numpy().reshape(len(points), -1)


def _positions(points: pa.Table) -> np.ndarray:
    return _vectors(points) + points["nudge"].to_numpy()[:, None]


def _rank_within_groups(groups: np.ndarray) -> np.ndarray:
    """The place of each entry of a sorted array among its equals, from 0."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups)


def _concat_parts(parts: Iterable[tuple]) -> Iterator[np.ndarray]:
    return map(np.concatenate, zip(*parts))


def _rechunk_table(rows: pa.Table) -> pa.Table:
    return pa.Table.from_batches(rows.to_batches(_BATCH_ROWS), rows.schema)


def _rebatch_tables(tables: Iterable[pa.Table], size: int) -> Iterator[pa.Table]:
    """The same rows in tables of ``size``, wherever the given tables end."""
    held = []
    for table in tables:
        held.append(table)
        while sum(map(len, held)) >= size:
            rows = pa.concat_tables(held)
            yield rows.slice(0, size)
            held = [rows.slice(size)]
    if sum(map(len, held)):
        yield pa.concat_tables(held)


class _Finds(NamedTuple):
    """Arrays with an entry per find: the row of the visitor, that of the resident, how far."""

    asker: np.ndarray = np.empty(0, int)
    found: np.ndarray = np.empty(0, int)
    distance: np.ndarray = np.empty(0)

    def only(self, kept: np.ndarray) -> "_Finds":
        return _Finds(*(column[kept] for column in self))

    def best(self, k: int) -> "_Finds":
        ranked = np.lexsort((self.found, self.distance, self.asker))
        return self.only(ranked[_rank_within_groups(self.asker[ranked]) < k])


class _PartitionLayout(NamedTuple):
    """The leaves of ``tree`` are the regions, and ``zones`` equal subtrees of it are the zones."""

    tree: np.ndarray
    zones: int

    @property
    def zone_regions(self) -> int:
        return (len(self.tree) + 1) // 2 // self.zones

    def visits(
        self, positions: np.ndarray, radii: np.ndarray, **start
    ) -> Iterator[np.ndarray]:
        """The ``visited_leaves`` of any number of points, a bounded number at a time."""
        parts = []
        for first in range(0, len(positions), _BATCH_ROWS):
            some = slice(first, first + _BATCH_ROWS)
            row, *visit = find_leaves_in_radius(
                self.tree, positions[some], radii[some], **start
            )
            parts.append((first + row, *visit))
        return _concat_parts(parts)


class _ZoneIndex:
    """The residents of one zone inside a task, ready to be searched."""

    def __init__(
        self, residents: pa.Table, layout: _PartitionLayout, k: int, reach: float
    ):
        self._layout = layout
        self._k = k
        self._reach = reach
        self._number = residents["zone"][0].as_py()
        self._residents = residents.sort_by("id")
        self._vectors, self._positions = _vectors(self._residents), _positions(
            self._residents
        )
        self._regions = find_containing_leaves(layout.tree, self._positions)

    def departures(self) -> pa.Table:
        """Each resident once for every zone that it reaches, its own included."""
        layout, radii = self._layout, self._radii()
        row, region, _ = layout.visits(self._positions, self._reach * radii)
        trips = np.unique(region // layout.zone_regions * len(radii) + row)
        zone, row = np.divmod(trips, len(radii))
        stays = zone == self._number
        leaving = np.unique(row[~stays])
        at_home = self._search(self._residents, leaving, self._regions[leaving], radii)
        points = self._residents.select(["id", "vector", "zone"]).take(row)
        limits = [
            pa.array(limit[row], mask=stays)
            for limit in (radii, self._farthest(at_home))
        ]
        return pa.table(
            [*points.columns, zone.astype(np.int32), *limits],
            ["id", "vector", "home", "zone", "radius", "bound"],
        )

    def replies(self, guests: pa.Table) -> pa.Table:
        """Up to ``k`` residents for each guest, addressed to the zone that it came from."""
        finds = self._search_zone(guests, guests["radius"].to_numpy(), are_inside=False)
        finds = finds.only(finds.distance <= guests["bound"].to_numpy()[finds.asker])
        return self._named(guests, finds).append_column(
            "zone", guests["home"].take(finds.asker)
        )

    def ranked(self, replies: pa.Table) -> pa.Table:
        """What the residents find among themselves, ranked with the ``replies`` of other zones."""
        finds = self._search_zone(self._residents, self._radii(), are_inside=True)
        own = self._named(self._residents, finds)
        rows = pa.concat_tables(
            [own, replies.select(own.column_names).cast(own.schema)]
        )
        rows = rows.append_column(
            "asker", pc.index_in(rows["id"], self._residents["id"])
        )
        rows = rows.sort_by(
            [(name, "ascending") for name in ("asker", "distance", "neighbour_id")]
        )
        rank = pa.array(_rank_within_groups(rows["asker"].to_numpy()) + 1, pa.int32())
        return rows.drop_columns("asker").add_column(1, "neighbour_rank", rank)

    def _named(self, visitors: pa.Table, finds: _Finds) -> pa.Table:
        ids = visitors["id"].take(finds.asker), self._residents["id"].take(finds.found)
        return pa.table([*ids, finds.distance], ["id", "neighbour_id", "distance"])

    def _radii(self) -> np.ndarray:
        """A radius for each resident that holds ``k`` allowed others, by a quick look around."""
        size = len(self._residents)
        looks = self._look(
            self._residents, np.arange(size), self._regions, np.zeros(size)
        )
        return self._farthest(_Finds(*_concat_parts(looks)))

    def _farthest(self, finds: _Finds) -> np.ndarray:
        """How far off the last of each resident's ``k`` finds is; infinite if it has fewer."""
        distance = np.zeros(len(self._residents))
        np.maximum.at(distance, finds.asker, finds.distance)
        has_enough = np.bincount(finds.asker, minlength=len(distance)) == self._k
        return np.where(has_enough, distance, np.inf)

    def _search_zone(
        self, visitors: pa.Table, radii: np.ndarray, are_inside: bool
    ) -> _Finds:
        """Search each region of this zone for the visitors that reach it."""
        start = {
            "root": self._layout.zones - 1 + self._number,
            "are_inside": are_inside,
        }
        row, region, _ = self._layout.visits(
            _positions(visitors), self._reach * radii, **start
        )
        return self._search(visitors, row, region, radii)

    def _search(
        self, visitors: pa.Table, row: np.ndarray, region: np.ndarray, radii: np.ndarray
    ) -> _Finds:
        """The ``k`` best finds of each visitor over all its visits, by true distance."""
        vectors = _vectors(visitors)
        homes = find_containing_leaves(self._layout.tree, _positions(visitors))
        parts = [_Finds()]
        for finds in self._look(visitors, row, region, self._reach * radii):
            # A point has enough finds within its radius at home, so farther ones cannot count.
            is_home = homes[finds.asker] == self._regions[finds.found]
            asker, found, _ = finds.only(
                is_home | (finds.distance <= radii[finds.asker])
            )
            offsets = vectors[asker] - self._vectors[found]
            parts.append(_Finds(asker, found, np.linalg.norm(offsets, axis=1)))
        return _Finds(*_concat_parts(parts)).best(self._k)

    def _look(
        self,
        visitors: pa.Table,
        row: np.ndarray,
        region: np.ndarray,
        reaches: np.ndarray,
    ) -> Iterator[_Finds]:
        """Up to ``k`` finds per visit of a ``row`` to a ``region``, none itself or ``excluded``."""
        positions = _positions(visitors)
        size = len(self._residents)
        excluded = visitors["excluded"].combine_chunks()
        banning = pc.list_parent_indices(excluded).to_numpy()
        banned = self._rows_of(excluded.flatten())
        itself = self._rows_of(visitors["id"])
        for each in np.intersect1d(region, self._regions):
            visiting = np.sort(row[region == each])
            here = np.flatnonzero(self._regions == each)
            bans = self._regions[banned] == each
            counts = self._k + 1 + np.bincount(banning[bans], minlength=len(visitors))
            for asking in np.array_split(
                visiting, max(1, round(len(visiting) / _BATCH_ROWS))
            ):
                asker, found, distance = query_knn(
                    self._positions[here],
                    positions[asking],
                    reaches[asking],
                    counts[asking],
                )
                asker, found = asking[asker], here[found]
                allowed = ~np.isin(
                    asker * size + found, banning[bans] * size + banned[bans]
                )
                allowed &= found != itself[asker]
                yield _Finds(asker, found, distance).only(allowed).best(self._k)

    def _rows_of(self, ids: pa.Array) -> np.ndarray:
        return pc.index_in(ids, self._residents["id"]).fill_null(-1).to_numpy()


def _split_points_and_queries(batches: Iterable[pa.RecordBatch]):
    """Split the rows of a zone, residents first, into a list of those and a stream of guests."""
    tables, residents = map(pa.table, batches), []
    for table in tables:
        staying = np.count_nonzero(table["home"].to_numpy() == table["zone"].to_numpy())
        if staying:
            residents.append(table.slice(0, staying))
        if staying < len(table):
            return residents, itertools.chain([table.slice(staying)], tables)
    return residents, tables


class NeighbourIndex:
    """Points with a unique text ``id`` and a finite ``vector``, placed in regions for searching."""

    def __init__(
        self,
        points: DataFrame,
        region_points: int = REGION_POINTS,
        tree_depth: int = TREE_DEPTH,
    ):
        self._staged, size = materialize_with_metrics(
            stage,
            points.select("id", "vector"),
            count=F.count("*"),
            axes=F.max(F.size("vector")),
        )
        self.size = size["count"]
        self._region_points = region_points
        depth = math.ceil(math.log2(max(1, self.size / region_points)))
        tree = build_tree(np.empty((0, size["axes"] or 0)), 0)
        for above in range(0, depth, tree_depth):
            tree = self._deepened(tree, above, min(tree_depth, depth - above))
        self._layout = _PartitionLayout(
            tree, max(min(2**depth, _MIN_ZONES), 2**depth // _REGIONS_PER_TASK)
        )
        self.points = self._placed(self._staged, tree)

    def nearest(
        self,
        k: int,
        reach: float = DEFAULT_RADIUS_FACTOR,
        excluded: DataFrame | None = None,
    ) -> DataFrame:
        """For every point, ``k`` others by ``neighbour_rank``, or as many as there are.

        ``distance`` is always the true Euclidean distance. A lower ``reach`` is faster, but may
        pass over a neighbour for one a little farther away.

        ``excluded`` holds pairs of ``id`` and ``neighbour_id`` that must not be returned.
        """
        return self.candidates(k, reach, excluded).filter(F.col("neighbour_rank") <= k)

    def candidates(
        self, k: int, reach: float, excluded: DataFrame | None = None
    ) -> DataFrame:
        """What ``nearest`` chooses from: at most ``k`` rows from a point's zone, ``k`` from others.

        A zone is searched for its own residents last, where the replies of the others arrive, so
        those finds are never shuffled. An excluded pair travels only to the zone of its neighbour.
        """
        layout = self._layout
        share_size = _REGIONS_PER_TASK * self._region_points

        def depart(residents: pa.Table) -> pa.Table:
            return _rechunk_table(_ZoneIndex(residents, layout, k, reach).departures())

        def reply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            residents, guests = _split_points_and_queries(batches)
            host = (
                _ZoneIndex(pa.concat_tables(residents), layout, k, reach)
                if residents
                else None
            )
            for share in _rebatch_tables(guests, share_size):
                if host:
                    yield from host.replies(share).to_batches(_BATCH_ROWS)

        def rank(residents: pa.Table, replies: pa.Table) -> pa.Table:
            return _rechunk_table(
                _ZoneIndex(residents, layout, k, reach).ranked(replies)
            )

        points = self.points.selectExpr(
            f"int(region DIV {layout.zone_regions}) AS zone", "id", "vector"
        )
        if excluded is not None:
            zones = points.selectExpr("id AS neighbour_id", "zone")
            pairs = excluded.select("id", "neighbour_id")
            excluded = stage(join_lookup(pairs, zones, ["neighbour_id"], "inner"))
        homes = self._dealt(points, excluded).groupBy("zone")
        place = F.row_number().over(
            Window.partitionBy("zone", "id").orderBy("distance", "neighbour_id")
        )
        replies = (
            self._dealt(homes.applyInArrow(depart, _QUERY_SCHEMA), excluded)
            .sortWithinPartitions(F.col("home") != F.col("zone"), "id")
            .mapInArrow(reply, _CANDIDATE_SCHEMA)
            .repartitionById(layout.zones, "zone")
            .withColumn("place", place)
            .filter(F.col("place") <= k)
        )
        return homes.cogroup(replies.groupBy("zone")).applyInArrow(rank, _RESULT_SCHEMA)

    def _dealt(self, points: DataFrame, excluded: DataFrame | None) -> DataFrame:
        """One partition per zone; each point gets its nudge and the residents ``excluded`` for it.

        The pairs share the shuffle of the points, because a join would move every vector again.
        """
        if excluded is None:
            dealt = points.repartitionById(self._layout.zones, "zone")
            return dealt.select(
                "*", _jitter(), F.lit(None).cast("array<string>").alias("excluded")
            )
        values = [
            F.first(name, True).alias(name)
            for name in points.drop("zone", "id").columns
        ]
        return (
            points.unionByName(excluded, allowMissingColumns=True)
            .repartitionById(self._layout.zones, "zone")
            .groupBy("zone", "id")
            .agg(*values, F.collect_set("neighbour_id").alias("excluded"))
            .filter(F.isnotnull("vector"))
            .select("*", _jitter())
        )

    def _deepened(self, tree: np.ndarray, above: int, depth: int) -> np.ndarray:
        """Halve each region that ``above`` halvings have made ``depth`` more times."""
        share = _SAMPLES_PER_LEAF * 2 ** (above + depth) / self.size
        sample = self._staged.filter(
            F.abs(F.xxhash64("id", F.lit(above)) / 2.0**63) < share
        )

        def grow(points: pa.Table) -> pa.Table:
            subtree = build_tree(_positions(points.sort_by("id")), depth)
            return pa.table(
                {"region": points["region"][:1], "tree": [subtree.tobytes()]}
            )

        by_region = self._placed(sample, tree).groupBy("region")
        grown = by_region.applyInArrow(grow, "region int, tree binary").collect()
        return attach_subtrees(
            tree, {region: np.frombuffer(nodes) for region, nodes in grown}, depth
        )

    @staticmethod
    def _placed(points: DataFrame, tree: np.ndarray) -> DataFrame:
        """Add to each point its nudge and its ``region``, a leaf of ``tree``."""

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                regions = find_containing_leaves(tree, _positions(pa.table(batch)))
                yield batch.append_column("region", pa.array(regions, pa.int32()))

        schema = "id string, vector array<double>, nudge double, region int"
        return points.select("id", "vector", _jitter()).mapInArrow(place, schema)
