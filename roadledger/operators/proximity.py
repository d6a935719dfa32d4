"""Spatiotemporal self-join that finds nearby earlier points without comparing all pairs in dense areas.

Points are indexed in a space-time grid, and each point probes the cells that overlap its search range. In a
sparse cell, the probe is compared with every candidate point. In a dense cell, it is tested against the
bounding box instead:

* If the box is beyond the distance threshold, the probe is pruned.
* If the box is entirely within the threshold, only time matters, so a running count gives the result.
* Otherwise the box is split into octants, and each octant is probed.

Results are exact, and no probe is compared with more than ``POINTS_PER_CELL`` points.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadledger.functions.geo import EARTH_RADIUS_M, arc_to_chord
from roadledger.functions.times import MICROS_PER_MINUTE
from roadledger.operators.running import running_sum
from roadledger.scratch import prepare_lookup_table, write_scratch_table

POINTS_PER_CELL = 256

_AXES = ("x", "y", "z")
_POINT_STRUCT = "struct(t, id, x, y, z)"
# Three grid coordinates are packed into one 64-bit integer.
_CELLS_PER_AXIS = 2**21


@dataclass(frozen=True)
class ProximityThreshold:
    """Maximum great-circle distance and time difference between two points. Both limits are inclusive."""

    metres: float = 500.0
    minutes: int = 30

    def __post_init__(self):
        if self.minutes < 1 or self.clique_side * _CELLS_PER_AXIS < 2 * EARTH_RADIUS_M:
            raise ValueError("a reach must span at least 11 metres and one minute")

    @property
    def chord(self) -> float:
        """The distance limit as a chord length, in metres."""
        return arc_to_chord(self.metres)

    @property
    def micros(self) -> int:
        """The time limit in microseconds, which is also the length of a time slot."""
        return self.minutes * MICROS_PER_MINUTE

    @property
    def clique_side(self) -> float:
        """The side length of a cube in which every pair of points is within the distance limit."""
        return 0.999 * self.chord / math.sqrt(3)


def clique_cell_id(point_col: str, threshold: ProximityThreshold) -> Column:
    """Return the id of a point's space-time cell, sized so that all pairs in it are within the threshold."""
    coordinates = [
        f"floor({point_col}.{axis} / {threshold.clique_side}d)" for axis in _AXES
    ]
    return F.expr(
        f"concat({_slot(point_col, threshold)}, '/', {_pack_coordinates(coordinates)})"
    )


def chord_distance(left_col: str, right_col: str) -> Column:
    """Return the Euclidean distance between two points, in metres."""
    return F.expr(f"sqrt({_squared_length(f'{left_col}.{{0}} - {right_col}.{{0}}')})")


def find_predecessors(
    points: DataFrame, threshold: ProximityThreshold, simultaneous: bool = False
) -> DataFrame:
    """Find the earlier points within the threshold of each point, returning ``point, previous, found``.

    ``points`` has a unique ``id``, a time ``t`` in microseconds and coordinates ``x, y, z``. ``point`` and
    ``previous`` are structs of those columns. Each row represents a disjoint group of a point's predecessors, all
    within the threshold of each other. ``found`` is the group size and ``previous`` its latest point, with ties
    broken by lowest id. With ``simultaneous``, points with the same time and a higher id also count as earlier.
    """
    candidates, probes = _assign_initial_cells(points, threshold)
    matches = []
    while True:
        dense_cells, dense_cell_count = write_scratch_table(
            _find_dense_cells(candidates)
        )
        if dense_cell_count == 0:
            return reduce(
                DataFrame.unionByName,
                matches,
                _match_pairwise(probes, candidates, threshold, simultaneous),
            )
        sparse_candidates = candidates.join(dense_cells, ["slot", "cell"], "left_anti")
        matches.append(
            _match_pairwise(probes, sparse_candidates, threshold, simultaneous)
        )

        candidates, _ = write_scratch_table(
            candidates.join(dense_cells, ["slot", "cell"])
        )
        probes, _ = write_scratch_table(
            _prune_by_bounding_box(
                probes.join(dense_cells, ["slot", "cell"]), threshold
            )
        )
        covering_probes = probes.filter("covers")
        if not covering_probes.isEmpty():
            matches.append(
                _match_by_time(covering_probes, candidates, threshold, simultaneous)
            )
        if probes.filter("NOT covers").isEmpty():
            return reduce(DataFrame.unionByName, matches)
        candidates, probes = _split_into_octants(
            candidates, probes.filter("NOT covers")
        )


def _squared_length(template: str) -> str:
    """Build SQL that sums the square of ``template`` over all axes, substituting each axis for ``{0}``."""
    return " + ".join(
        f"({template.format(axis)}) * ({template.format(axis)})" for axis in _AXES
    )


def _slot(point_col: str, threshold: ProximityThreshold) -> str:
    return f"({point_col}.t - pmod({point_col}.t, {threshold.micros})) div {threshold.micros}"


def _pack_coordinates(coordinates: list[str]) -> str:
    x, y, z = coordinates
    return f"({x} * {_CELLS_PER_AXIS} + {y}) * {_CELLS_PER_AXIS} + {z}"


def _assign_initial_cells(
    points: DataFrame, threshold: ProximityThreshold
) -> tuple[DataFrame, DataFrame]:
    """Return each point as a candidate in its own cell and as a probe of the cells that may hold its predecessors.

    Cells are much wider than the distance threshold, so most points probe only their own cell, in two time slots.
    """
    cell_size = 16 * threshold.chord
    margin = 1.001 * threshold.chord
    cell_expr = _pack_coordinates(
        [f"floor(previous.{axis} / {cell_size}d)" for axis in _AXES]
    )
    candidates = points.selectExpr(f"{_POINT_STRUCT} AS previous").selectExpr(
        "previous", f"{_slot('previous', threshold)} AS slot", f"{cell_expr} AS cell"
    )
    probes = points.selectExpr(f"{_POINT_STRUCT} AS point")
    for axis in _AXES:
        first_cell, last_cell = (
            f"floor((point.{axis} {sign} {margin}d) / {cell_size}d)" for sign in "-+"
        )
        probes = probes.withColumn(
            f"cell_{axis}", F.expr(f"explode(sequence({first_cell}, {last_cell}))")
        )
    slot_expr = _slot("point", threshold)
    return candidates, probes.selectExpr(
        "point",
        f"explode(array({slot_expr} - 1, {slot_expr})) AS slot",
        f"{_pack_coordinates([f'cell_{axis}' for axis in _AXES])} AS cell",
    )


def _find_dense_cells(candidates: DataFrame) -> DataFrame:
    """Return the cells exceeding ``POINTS_PER_CELL``, each with its bounding box and a generated ``box`` id."""
    bounds = [
        F.expr(f"{agg}(previous.{axis}) AS {agg}_{axis}")
        for axis in _AXES
        for agg in ("min", "max")
    ]
    cells = candidates.groupBy("slot", "cell").agg(F.expr("count(*) AS size"), *bounds)
    return cells.filter(f"size > {POINTS_PER_CELL}").withColumn(
        "box", F.monotonically_increasing_id()
    )


def _match_pairwise(
    probes: DataFrame,
    candidates: DataFrame,
    threshold: ProximityThreshold,
    simultaneous: bool,
) -> DataFrame:
    tie_condition = "previous.id > point.id" if simultaneous else "false"
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would broadcast the probes.
    return (
        probes.join(candidates.hint("merge"), ["slot", "cell"])
        .filter(
            f"point.t - previous.t BETWEEN 0 AND {threshold.micros} AND (previous.t < point.t OR {tie_condition})"
        )
        .filter(
            f"{_squared_length('point.{0} - previous.{0}')} <= {threshold.chord**2}d"
        )
        .selectExpr("point", "previous", "1L AS found")
    )


def _prune_by_bounding_box(
    probes: DataFrame, threshold: ProximityThreshold
) -> DataFrame:
    """Drop probes of out-of-range boxes. Set ``covers`` if the probe and the box's points are all mutually in range."""
    min_dist_sq = _squared_length(
        "greatest(min_{0} - point.{0}, point.{0} - max_{0}, 0d)"
    )
    max_dist_sq = _squared_length("greatest(point.{0} - min_{0}, max_{0} - point.{0})")
    diagonal_sq = _squared_length("max_{0} - min_{0}")
    return probes.filter(f"{min_dist_sq} <= {threshold.chord**2}d").selectExpr(
        "point",
        "slot",
        "box",
        f"greatest({max_dist_sq}, {diagonal_sq}) <= {threshold.chord**2}d AS covers",
    )


def _filter_to_probed_boxes(candidates: DataFrame, probes: DataFrame) -> DataFrame:
    return candidates.join(
        prepare_lookup_table(probes.select("box").distinct()), "box", "left_semi"
    )


def _match_by_time(
    probes: DataFrame,
    candidates: DataFrame,
    threshold: ProximityThreshold,
    simultaneous: bool,
) -> DataFrame:
    """Match probes against fully covered boxes by sorting one marker row per probe together with the candidates.

    Each box belongs to one time slot. In the probe's own slot, the predecessors are the candidates before the marker.
    In the previous slot, the marker is at the start of the lookback interval, and they are the candidates after it.
    """
    is_same_slot = f"slot = {_slot('point', threshold)}"
    tiebreaker = f"CASE WHEN {is_same_slot} AND {simultaneous} THEN point.id END"
    markers = probes.selectExpr(
        "box",
        f"CASE WHEN {is_same_slot} THEN point.t ELSE point.t - {threshold.micros} END AS t",
        f"{tiebreaker} AS id",
        "0L AS members",
        "point",
        f"{is_same_slot} AS looks_back",
    )
    events = _filter_to_probed_boxes(candidates, probes).selectExpr(
        "box", "previous.t", "previous.id", "1L AS members", "previous"
    )
    # Break time ties by descending id, so that the last candidate counted is the one to return as `previous`.
    order_by = ["t", F.desc_nulls_first("id"), "members", "point.id"]
    running_counts = running_sum(
        events.unionByName(markers, allowMissingColumns=True),
        ["box"],
        order_by,
        "members",
    )
    running_counts, _ = write_scratch_table(running_counts)
    ranked_candidates = running_counts.filter("members = 1").selectExpr(
        "box", "running_sum AS rank", "previous"
    )
    probe_counts = running_counts.filter("members = 0").selectExpr(
        "box",
        "CASE WHEN looks_back THEN running_sum ELSE group_sum END AS rank",
        "CASE WHEN looks_back THEN running_sum ELSE group_sum - running_sum END AS found",
        "point",
    )
    return (
        probe_counts.filter("found > 0")
        .join(ranked_candidates, ["box", "rank"])
        .select("point", "previous", "found")
    )


def _split_into_octants(
    candidates: DataFrame, probes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Bisect the probed boxes along each axis. The octants become the cells of the next iteration."""
    octant_bits = [
        f"{2**bit} * int(previous.{axis} > min_{axis} AND previous.{axis} >= (min_{axis} + max_{axis}) / 2)"
        for bit, axis in enumerate(_AXES)
    ]
    return (
        _filter_to_probed_boxes(candidates, probes).selectExpr(
            "previous", "slot", f"box * 8 + {' + '.join(octant_bits)} AS cell"
        ),
        probes.selectExpr(
            "point", "slot", "explode(sequence(box * 8, box * 8 + 7)) AS cell"
        ),
    )
