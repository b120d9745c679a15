"""Exact geospatial radius searches that remain efficient in dense areas.

Points are indexed in a 3D grid whose cells are as wide as the search diameter, so each probe (query
point) overlaps eight cells and finds them with an equi-join. A cell's bounding box is checked
first: the cell may be pruned as out of range, or resolved from its aggregates. Otherwise the probe
is compared with each point of a leaf cell, or descends into the children of a dense cell. This
avoids joining a probe to every point in a dense area.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    when,
)

from epitally.functions.geo import cartesian, chord_metres, distance_metres
from epitally.operators.lookups import join_lookup
from epitally.session import get_shuffle_partitions
from epitally.workspace import materialize

_AXES = ("x", "y", "z")
_SPLITS_PER_AXIS = 4
_MIN_CELL_SIDE_METRES = 0.001
_MIN_RADIUS_METRES = 10
DEFAULT_LEAF_POINTS = 64


@dataclass(frozen=True)
class _IndexLevel:
    """The grid cells at one resolution, keyed by ``parent``, and their points."""

    cubes: DataFrame
    points: DataFrame

    def visit(self, frontier: DataFrame) -> DataFrame:
        """Join probes to cells on ``parent``, keeping cells within the probe's ``reach``."""
        axis_offsets = [
            (col(f"min_{a}") - col(a), col(a) - col(f"max_{a}")) for a in _AXES
        ]
        bbox_distances = {
            "closest": _vector_norm(
                greatest(below, above, lit(0.0)) for below, above in axis_offsets
            ),
            "farthest": _vector_norm(
                least(below, above) for below, above in axis_offsets
            ),
        }
        candidates = join_lookup(frontier, self.cubes, ["parent"]).withColumns(
            bbox_distances
        )
        return candidates.filter("closest <= reach")


# Evaluates probes against one level. Returns partial results and the unresolved probe-cell pairs.
_Triage = Callable[[DataFrame, _IndexLevel], tuple[DataFrame | None, DataFrame]]


class PointIndex:
    """A spatial index over distinct, valid points (``lat``, ``long_`` and any other columns).

    Distances are great-circle, rounded to metres, and the radius is inclusive. A probe only matches
    points with equal values in the ``by`` columns. ``weight`` names the column ``totals`` sums.
    With ``rank``, ``nearest`` only matches points with a lower value in that column than the probe.
    """

    def __init__(
        self,
        points: DataFrame,
        radius_metres: int,
        *,
        by: Sequence[str] = (),
        weight: str | None = None,
        rank: str | None = None,
        leaf_points: int = DEFAULT_LEAF_POINTS,
    ) -> None:
        if radius_metres < _MIN_RADIUS_METRES:
            raise ValueError(f"The radius must be at least {_MIN_RADIUS_METRES} metres")
        self._radius = radius_metres
        self._by = by
        self._weight = weight
        self._rank = rank
        # Rounding extends the effective radius by half a metre. These two chord lengths are safe
        # lower and upper bounds on that limit.
        self._surely_within = chord_metres(radius_metres)
        self._reach = chord_metres(radius_metres + 1)
        cartesian_points = points.withColumns(cartesian(col("lat"), col("long_")))
        # A level-1 cell is small enough that all its points are within the radius of each other,
        # so they already form a connected group, or ``patch``.
        self.points = materialize(
            cartesian_points.withColumn("patch", self._cube(level=1))
        )
        self._levels = list(self._build_levels(leaf_points))

    def totals(self, probes: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return ``n_points`` within the radius and their ``total`` weight for each probe key."""

        def evaluate_level(
            frontier: DataFrame, level: _IndexLevel
        ) -> tuple[DataFrame, DataFrame]:
            candidates = level.visit(frontier)
            is_covered = col("farthest") <= self._surely_within
            return candidates.filter(is_covered).select(
                *keys, "n", "weight"
            ), candidates.filter(~is_covered)

        pairs, covered_cells = self._search(
            probes.select(*self._probe_columns(keys)), evaluate_level
        )
        weight = col("point")[self._weight].alias("weight")
        partial_totals = [
            pairs.select(*keys, lit(1).alias("n"), weight),
            *covered_cells,
        ]
        aggregates = F.sum("n").alias("n_points"), F.sum("weight").alias("total")
        return _union_all(partial_totals).groupBy(*keys).agg(*aggregates)

    def nearest(
        self, probes: DataFrame, keys: Sequence[str], *, elsewhere: bool = False
    ) -> DataFrame:
        """Return the nearest ``point`` (a struct) and its distance in ``metres`` per probe key.

        Ties are broken by the smaller ``lat``, then ``long_``. ``elsewhere`` excludes points at the
        probe's own coordinates. Probes with no match within the radius are omitted.
        """

        def filter_by_rank(candidates: DataFrame) -> DataFrame:
            rank = self._rank
            return (
                candidates.filter(col("witness")[rank] < col(rank))
                if rank
                else candidates
            )

        # Each cell's representative point (``witness``) bounds the nearest distance, unless it is
        # the probe itself. The margin retains points that tie with it after rounding to metres.
        witness_distance = _euclidean_distance(col("witness"))
        upper_bound = F.min(
            when(witness_distance > (1 if elsewhere else -1), witness_distance + 2)
        )

        def evaluate_level(
            frontier: DataFrame, level: _IndexLevel
        ) -> tuple[None, DataFrame]:
            bounds = (
                filter_by_rank(level.visit(frontier))
                .groupBy(*keys)
                .agg(upper_bound.alias("enough"))
            )
            bounded = frontier.join(bounds, list(keys), "left")
            bounded = bounded.withColumn("reach", least("reach", "enough")).drop(
                "enough"
            )
            return None, filter_by_rank(
                level.visit(_repartition_and_checkpoint(bounded))
            )

        pairs, _ = self._search(
            probes.select(*self._probe_columns(keys)), evaluate_level
        )
        if self._rank:
            pairs = pairs.filter(col("point")[self._rank] < col(self._rank))
        if elsewhere:
            pairs = pairs.filter("point.lat != lat OR point.long_ != long_")
        nearest_match = F.min(
            struct("metres", "point.lat", "point.long_", "point")
        ).alias("best")
        return (
            pairs.groupBy(*keys)
            .agg(nearest_match)
            .select(*keys, "best.point", "best.metres")
        )

    def patch_links(self) -> DataFrame:
        """Return edges (``a``, ``b``) between patches with points within range of each other."""
        probe_patch = col("patch")
        cell_patch = col("cube_patch")

        def evaluate_level(
            frontier: DataFrame, level: _IndexLevel
        ) -> tuple[DataFrame, DataFrame]:
            candidates = level.visit(frontier).filter(
                cell_patch.isNull() | (cell_patch > probe_patch)
            )
            connected = candidates.filter(
                cell_patch.isNotNull() & (col("farthest") <= self._surely_within)
            )
            edges = materialize(connected.select(probe_patch, cell_patch).distinct())
            return edges, join_lookup(candidates, edges, edges.columns, "left_anti")

        pairs, edges = self._search(
            self.points.select(*self._probe_columns(["patch"])), evaluate_level
        )
        leaf_edges = pairs.filter(col("point.patch") > probe_patch).select(
            probe_patch, "point.patch"
        )
        return _union_all([leaf_edges, *edges]).toDF("a", "b")

    def _probe_columns(self, keys: Sequence[str]) -> list[str]:
        rank_columns = [self._rank] if self._rank else []
        return list(dict.fromkeys([*keys, "lat", "long_", *self._by, *rank_columns]))

    def _side(self, level: int) -> float:
        return 2 * self._reach / _SPLITS_PER_AXIS**level

    def _cube(self, level: int) -> Column:
        return self._cube_id(floor(col(axis) / self._side(level)) for axis in _AXES)

    def _cube_id(self, indexes: Iterable[Column]) -> Column:
        return struct(
            *self._by, *(index.alias(axis) for axis, index in zip(_AXES, indexes))
        )

    def _build_levels(self, leaf_points: int) -> Iterator[_IndexLevel]:
        """Yield successively finer levels, each subdividing only the previous one's dense cells."""
        points = self.points
        for level in count():
            # Probes join directly to level-0 cells, so those cells are their own parents.
            id_columns = {
                "cube": self._cube(level),
                "parent": self._cube(max(level - 1, 0)),
            }
            indexed = points.withColumns(id_columns)
            can_split = lit(self._side(level) > _MIN_CELL_SIDE_METRES)
            cells = materialize(
                indexed.groupBy(*id_columns)
                .agg(*self._summary(level))
                .withColumn("is_crowded", can_split & (col("n") > leaf_points))
            )
            yield _IndexLevel(
                cells, indexed.select("cube", struct(*points.columns).alias("point"))
            )
            dense_cells = cells.filter("is_crowded").select("cube")
            if dense_cells.isEmpty():
                return
            points = materialize(
                join_lookup(indexed, dense_cells, ["cube"], "left_semi").drop(
                    *id_columns
                )
            )

    def _summary(self, level: int) -> list[Column]:
        rank_columns = [self._rank] if self._rank else []
        return [
            F.count("*").alias("n"),
            F.sum(self._weight or lit(1)).alias("weight"),
            *(F.min(axis).alias(f"min_{axis}") for axis in _AXES),
            *(F.max(axis).alias(f"max_{axis}") for axis in _AXES),
            # The cell's representative: one of its actual points, with the lowest rank.
            F.min(struct(*rank_columns, *_AXES)).alias("witness"),
            when(lit(level > 0), first("patch")).alias("cube_patch"),
        ]

    def _search(
        self, probes: DataFrame, evaluate_level: _Triage
    ) -> tuple[DataFrame, list[DataFrame]]:
        """Traverse the index, returning in-range probe-point pairs and per-level partial results."""
        probes = probes.withColumns(
            {**cartesian(col("lat"), col("long_")), "reach": lit(self._reach)}
        )
        min_indexes = [
            floor((col(axis) - self._reach) / self._side(0)) for axis in _AXES
        ]
        overlapping_cells = [
            self._cube_id(indexes)
            for indexes in product(*((i, i + 1) for i in min_indexes))
        ]
        frontier = probes.withColumn("cube", explode(array(*overlapping_cells)))
        if len(self._levels) == 1:
            return (
                self._in_reach(join_lookup(frontier, self._levels[0].points, ["cube"])),
                [],
            )

        pairs, partial_results = [], []
        for level in self._levels:
            resolved, unresolved = evaluate_level(
                _repartition_and_checkpoint(
                    frontier.withColumnRenamed("cube", "parent")
                ),
                level,
            )
            if resolved is not None:
                partial_results.append(resolved)
            leaves = unresolved.filter(~col("is_crowded")).select(*frontier.columns)
            pairs.append(join_lookup(leaves, level.points, ["cube"]))
            frontier = unresolved.filter("is_crowded").select(*frontier.columns)
        return self._in_reach(_union_all(pairs)), partial_results

    def _in_reach(self, pairs: DataFrame) -> DataFrame:
        point = col("point")
        metres = distance_metres(col("lat"), col("long_"), point["lat"], point["long_"])
        candidates = pairs.filter(_euclidean_distance(point) <= col("reach"))
        return candidates.withColumn("metres", metres).filter(
            col("metres") <= self._radius
        )


def _euclidean_distance(point: Column) -> Column:
    return _vector_norm(col(axis) - point[axis] for axis in _AXES)


def _repartition_and_checkpoint(frontier: DataFrame) -> DataFrame:
    """Repartition probes across all tasks and checkpoint; they are small but compute-intensive."""
    n_partitions = get_shuffle_partitions(frontier.sparkSession)
    return materialize(frontier.repartition(n_partitions, *_AXES))


def _vector_norm(components: Iterable[Column]) -> Column:
    x, y, z = components
    return sqrt(x * x + y * y + z * z)


def _union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.union(df), dfs)
