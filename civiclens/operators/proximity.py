"""Grouping points that lie close in place and time.

Points are dealt into small cells of the globe and slices of time.  Two points of one cell and slice are
always close enough, so they need no comparison: the cell's slice becomes a single node, however
many points it holds.  Only between nodes are places compared, each distinct place once with its first and last
time.  For this they are dealt into wider cells, and into those beside them that are within reach.  Nodes that are
linked by any chain form a group.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclens.operators.components import connected_components
from civiclens.sources.sinks import stored

EARTH_RADIUS_M = 6_371_000.0
_DEGREE_M = EARTH_RADIUS_M * math.pi / 180
# Cells in which places are compared, in limits of place and time: few places lie near enough to a border to be sent to several.
WIDE = 4


def great_circle_metres(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance along the great circle of a sphere, from degrees."""
    a, b = F.radians(lat1), F.radians(lat2)
    half = lambda x: F.pow(F.sin(x / 2), F.lit(2.0))
    h = half(b - a) + F.cos(a) * F.cos(b) * half(F.radians(lon2 - lon1))
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def _row(lat: Column, height: float) -> Column:
    return F.floor((lat + 90) / F.lit(height))


def _column(lon: Column, n: Column) -> Column:
    return F.pmod(F.floor((lon + 180) / 360 * n), n)


def _cell(lat: Column, lon: Column, metres: float) -> list[Column]:
    """Row and column of a cell in which no two points lie further apart than ``metres``."""
    height = metres / 2 / _DEGREE_M
    row = _row(lat, height)
    low, high = row * height - 90, (row + 1) * height - 90
    widest = F.when(low * high <= 0, 0.0).otherwise(F.least(F.abs(low), F.abs(high)))
    return [row, _column(lon, F.ceil(F.cos(F.radians(widest)) * (360 * _DEGREE_M / (0.68 * metres))))]


def _columns_of(row: Column, height: float, metres: float) -> Column:
    """Number of columns in a row of the coarse grid: each is ``WIDE`` times wider than ``metres``, in the rows beside it too."""
    low, high = (row - 1) * height - 90, (row + 2) * height - 90
    narrowest = F.least(F.lit(90.0), F.greatest(F.abs(low), F.abs(high)))
    n = F.floor(F.cos(F.radians(narrowest)) * (360 * _DEGREE_M / (1.2 * WIDE * metres)))
    return F.when(n < 8, F.lit(1)).otherwise(n)


def cells_in_reach(metres: float) -> Column:
    """The wide cells (row, column, period) in which points close to (lat, lon) may lie, in this time ``slice`` or the next."""
    reach = metres * (1 + 1e-9) / _DEGREE_M
    cells = []
    for edge in (-reach, reach):
        row = _row(F.col("lat") + edge, WIDE * reach)
        n = _columns_of(row, WIDE * reach, metres)
        for side in (-1 / WIDE, 1 / WIDE):
            column = F.pmod(F.floor((F.col("lon") + 180) / 360 * n + side), n)
            cells += [F.struct(row.alias("row"), column.alias("column"), F.floor((F.col("slice") + later) / WIDE).alias("period")) for later in (0, 1)]
    return F.array_distinct(F.array(*cells))


def close_groups(points: DataFrame, metres: float, seconds: float) -> DataFrame:
    """(id, first_id, group_size, first_at, at) of the ``points`` (id, key, at, lat, lon) in groups of two or more.

    ``id`` is a unique number and ``at`` a timestamp.  Points with equal ``key`` at most ``metres`` and ``seconds`` apart are
    linked; chains of links make groups.  A group is named after its earliest point, the smallest
    ``id`` among ties.  Rows with a NULL in any column are left out.
    """
    limit = int(seconds * 1_000_000)
    whole = points.select("id", "key", F.unix_micros("at").alias("t"), F.col("lat").cast("double").alias("lat"), F.col("lon").cast("double").alias("lon")).dropna()
    row, column = _cell(F.col("lat"), F.col("lon"), metres)
    dealt = whole.withColumns({"slice": F.floor(F.col("t") / F.lit(limit)), "cell_row": row, "cell_column": column})
    cell = ["key", "slice", "cell_row", "cell_column"]
    placed = stored(dealt.join(dealt.groupBy(*cell).agg(F.min("id").alias("node")), cell).drop("cell_row", "cell_column"), "points")

    reach = metres * (1 + 1e-9) / _DEGREE_M
    height = WIDE * reach
    spots = stored(placed.groupBy("key", "slice", "node", "lat", "lon").agg(F.min("t").alias("first"), F.max("t").alias("last")), "spots")
    row = _row(F.col("lat"), height)
    right = spots.select(
        "key", "slice", "node", "lat", "lon", "first", row.alias("row"), _column(F.col("lon"), _columns_of(row, height, metres)).alias("column"),
        F.floor(F.col("slice") / WIDE).alias("period"))
    left = spots.select(
        "key", F.col("slice").alias("own"), F.col("node").alias("src"), F.col("lat").alias("lat1"), F.col("lon").alias("lon1"), "last", F.inline(cells_in_reach(metres)))
    in_time = F.when(F.col("slice") == F.col("own"), F.col("src") < F.col("node")).otherwise(
        (F.col("slice") == F.col("own") + 1) & (F.col("first") - F.col("last") <= limit))
    links = left.join(right, ["key", "row", "column", "period"]).where(
        in_time & (F.abs(F.col("lat") - F.col("lat1")) <= reach)
        & (great_circle_metres(F.col("lat1"), F.col("lon1"), F.col("lat"), F.col("lon")) <= metres)
    ).select("src", F.col("node").alias("dst")).distinct()

    grouped = placed.join(connected_components(links), "node", "left").select("id", "t", F.coalesce("root", "node").alias("root"))
    groups = grouped.groupBy("root").agg(F.count(F.lit(1)).alias("group_size"), F.min(F.struct("t", "id")).alias("first")).where("group_size > 1")
    return grouped.join(groups, "root").select(
        "id", F.col("first.id").alias("first_id"), "group_size", F.timestamp_micros("first.t").alias("first_at"), F.timestamp_micros("t").alias("at"))
