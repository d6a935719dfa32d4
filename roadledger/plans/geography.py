"""Geospatial accident queries."""

from pyspark.sql import DataFrame, SparkSession

from roadledger.operators import spatial
from roadledger.plans import sql
from roadledger.plans.inputs import clean_accidents

_GEOLOCATED_CTES = f"""{sql.CLEAN_CTE},
placed AS (
    SELECT * FROM clean WHERE abs(start_lat) <= 90 AND abs(start_lng) <= 180 AND (start_lat <> 0 OR start_lng <> 0))"""
_NEARBY_PAIRS_CTES = f"""{_GEOLOCATED_CTES},
points AS (
    SELECT id, start_time, radians(start_lat) AS lat, radians(start_lng) AS lng FROM placed
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY start_time, start_lat, start_lng) = 1),
near AS (
    SELECT a.id, b.id AS other_id, (epoch_us(a.start_time) - epoch_us(b.start_time)) / 1e6 AS gap_seconds,
           2 * 6371000 * asin(least(1, sqrt(sin((a.lat - b.lat) / 2) ** 2
                                            + cos(a.lat) * cos(b.lat) * sin((a.lng - b.lng) / 2) ** 2))) AS distance_m
    FROM points AS a JOIN points AS b
      ON b.start_time BETWEEN a.start_time - INTERVAL 30 MINUTE AND a.start_time + INTERVAL 30 MINUTE
    WHERE a.id <> b.id AND distance_m <= 500)"""


def secondary_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accidents within 30 minutes and 500 metres of an earlier one, with the most recent predecessor."""
    return spatial.find_secondary_accidents(clean_accidents(spark, data_dir))


SECONDARY_ACCIDENTS_SQL = f"""
WITH {_NEARBY_PAIRS_CTES}
SELECT id, count(*) OVER (PARTITION BY id) AS predecessor_count, other_id AS previous_id, gap_seconds, distance_m
FROM near WHERE gap_seconds > 0 QUALIFY row_number() OVER (PARTITION BY id ORDER BY gap_seconds, other_id) = 1"""


def accident_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accidents close in space and time, such as pile-ups and duplicate reports."""
    return spatial.find_accident_chains(clean_accidents(spark, data_dir))


ACCIDENT_CHAINS_SQL = f"""
WITH RECURSIVE {_NEARBY_PAIRS_CTES},
reached (id, member) AS (
    SELECT id, id FROM near UNION SELECT reached.id, other_id FROM reached JOIN near ON near.id = member)
SELECT reached.id, first(member ORDER BY start_time, member) AS chain_id, count(*) AS chain_size,
       min(start_time) AS chain_start, max(start_time) AS chain_end
FROM reached JOIN points ON points.id = member GROUP BY reached.id"""


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent high-density grid cells into hotspot regions, regardless of city boundaries."""
    return spatial.find_hotspot_regions(clean_accidents(spark, data_dir))


HOTSPOT_REGIONS_SQL = f"""
WITH RECURSIVE {_GEOLOCATED_CTES},
cells AS (
    SELECT floor(100 * start_lat)::INT AS y, floor(100 * start_lng)::INT AS x, count(*) AS n FROM placed GROUP BY ALL),
dense AS (SELECT * FROM cells WHERE n > (SELECT 2 * avg(n) FROM cells)),
touching AS (
    SELECT a AS cell, b AS other FROM dense AS a JOIN dense AS b
      ON b.y BETWEEN a.y - 1 AND a.y + 1 AND b.x BETWEEN a.x - 1 AND a.x + 1),
reached (cell, member) AS (
    SELECT cell, other FROM touching
    UNION SELECT reached.cell, other FROM reached JOIN touching ON touching.cell = member)
SELECT cell.y AS cell_y, cell.x AS cell_x, cell.n AS total_accidents, min(member).y AS region_y,
       min(member).x AS region_x, count(*) AS region_cells, sum(member.n)::BIGINT AS region_accidents
FROM reached GROUP BY ALL"""
