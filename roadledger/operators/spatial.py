"""Proximity analysis and spatial clustering of accidents, independent of the reported city or state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.functions.aggregates import total_accidents
from roadledger.functions.geo import (
    CELLS_PER_DEGREE,
    chord_to_arc,
    to_cartesian,
    has_valid_coordinates,
    grid_cell_columns,
)
from roadledger.operators.components import connected_components
from roadledger.operators.proximity import (
    ProximityThreshold,
    chord_distance,
    clique_cell_id,
    find_predecessors,
)
from roadledger.scratch import (
    checkpoint_df,
    checkpoint_with_metrics,
    prepare_lookup_table,
    write_scratch_table,
)

DEFAULT_PROXIMITY = ProximityThreshold(metres=500, minutes=30)

# Grid cells are numbered in row-major order. A row spans more than 360 degrees to prevent wraparound.
_CELLS_PER_ROW = 400 * CELLS_PER_DEGREE


def build_accident_points(reports: DataFrame) -> DataFrame:
    """Materialize one ``id, t, x, y, z`` point per id, from its earliest report with valid coordinates."""
    earliest = F.expr(
        "min(struct(unix_micros(start_time) AS t, start_lat AS lat, start_lng AS lng)) AS first"
    )
    positions = (
        reports.filter(has_valid_coordinates())
        .groupBy("id")
        .agg(earliest)
        .select("id", "first.*")
    )
    points, _ = write_scratch_table(
        positions.withColumns(to_cartesian("lat", "lng")).drop("lat", "lng")
    )
    return points


def find_secondary_accidents(
    reports: DataFrame, threshold: ProximityThreshold = DEFAULT_PROXIMITY
) -> DataFrame:
    """Find accidents that started shortly after nearby ones, with their predecessor count and latest predecessor."""
    latest = F.expr(
        "min_by(struct(previous.id AS id, point.t - previous.t AS gap, chord), (-previous.t, previous.id))"
    )
    return (
        find_predecessors(build_accident_points(reports), threshold)
        .withColumn("chord", chord_distance("point", "previous"))
        .groupBy("point.id")
        .agg(F.expr("sum(found) AS predecessor_count"), latest.alias("latest"))
        .select(
            "id",
            "predecessor_count",
            F.expr("latest.id AS previous_id"),
            F.expr("latest.gap / 1e6 AS gap_seconds"),
            chord_to_arc(F.col("latest.chord")).alias("distance_m"),
        )
    )


def find_accident_chains(
    reports: DataFrame, threshold: ProximityThreshold = DEFAULT_PROXIMITY
) -> DataFrame:
    """Group accidents that are within the threshold of another into chains, using connected components.

    ``chain_id`` is the id of the chain's earliest accident. Graph nodes are clique cells, in which all accidents
    are linked to each other, so a dense cluster of any size collapses to a single node.
    """
    points = build_accident_points(reports)
    links = find_predecessors(points, threshold, simultaneous=True)
    edges = links.select(
        clique_cell_id("point", threshold).alias("a"),
        clique_cell_id("previous", threshold).alias("b"),
    )
    chains = connected_components(edges)
    accidents = points.selectExpr(
        "id", "timestamp_micros(t) AS start", "struct(*) AS point"
    )
    chain_members = checkpoint_df(
        accidents.withColumn("node", clique_cell_id("point", threshold))
        .join(chains, "node")
        .select("id", "start", "component")
    )
    chain_stats = chain_members.groupBy("component").agg(
        F.expr("min(struct(start, id)).id AS chain_id"),
        F.expr("count(*) AS chain_size"),
        F.expr("min(start) AS chain_start"),
        F.expr("max(start) AS chain_end"),
    )
    return chain_members.join(prepare_lookup_table(chain_stats), "component").drop(
        "component", "start"
    )


def find_hotspot_regions(reports: DataFrame) -> DataFrame:
    """Find grid cells with over twice the mean count of non-empty cells, and group adjacent ones into regions.

    Each region is identified by its lowest-numbered cell.
    """
    cells, metrics = checkpoint_with_metrics(
        reports.filter(has_valid_coordinates())
        .withColumns(grid_cell_columns())
        .groupBy("cell_y", "cell_x")
        .agg(total_accidents()),
        reports=F.zeroifnull(F.sum("total_accidents")),
    )
    hotspot_threshold = 2 * metrics["reports"] // max(metrics["rows"], 1)
    hotspot_cells = cells.filter(f"total_accidents > {hotspot_threshold}").withColumn(
        "node", F.expr(f"bigint(cell_y) * {_CELLS_PER_ROW} + cell_x")
    )
    # Link each cell to itself, its right neighbour and the three above it; symmetry covers the other four.
    neighbours = ", ".join(
        f"node + {offset}"
        for offset in (0, 1, _CELLS_PER_ROW - 1, _CELLS_PER_ROW, _CELLS_PER_ROW + 1)
    )
    edges = hotspot_cells.selectExpr(
        "node AS a", f"explode(array({neighbours})) AS b"
    ).join(hotspot_cells.selectExpr("node AS b"), "b", "left_semi")
    region_members = hotspot_cells.join(connected_components(edges), "node")
    region_stats = region_members.groupBy("component").agg(
        F.expr("min_by(cell_y, node) AS region_y"),
        F.expr("min_by(cell_x, node) AS region_x"),
        F.expr("count(*) AS region_cells"),
        F.expr("sum(total_accidents) AS region_accidents"),
    )
    return region_members.join(prepare_lookup_table(region_stats), "component").drop(
        "component", "node"
    )
