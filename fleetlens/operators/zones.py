"""Zone assignment of readings from the zone box dimension.

Boxes are closed lat/lon rectangles with a unique priority; a point takes the
box with the lowest priority number that contains it.  Instead of testing
every point against every box, the boxes are indexed by a coarse grid: each
grid cell lists the boxes touching it in priority order, the cell list is
joined to the readings on the cell id (a broadcast hash join when the list
is small), and the first containing box in the list wins.  A point lies in
a box only if its cell is one the box touches, because floor(x / size) is
monotone, so the index never loses a match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import UNKNOWN_ZONE

# Grid cell edge in degrees.
DEFAULT_CELL_DEGREES = 0.01
# Largest cell list that is broadcast to every task.
MAX_BROADCAST_CELLS = 2_000_000


def _cell(x: Column, size: float) -> Column:
    return F.floor(x / F.lit(size)).cast("long")


def zone_cells(zones: DataFrame, cell_degrees: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """Grid index of the zone boxes: (cell_y, cell_x) -> boxes sorted by priority."""
    box = F.struct("priority", "zone", "lat_min", "lat_max", "lon_min", "lon_max")
    return (
        zones.select(
            box.alias("box"),
            F.explode(F.sequence(_cell(F.col("lat_min"), cell_degrees), _cell(F.col("lat_max"), cell_degrees))).alias("cell_y"),
            F.col("lon_min"), F.col("lon_max"),
        )
        .select(
            "box", "cell_y",
            F.explode(F.sequence(_cell(F.col("lon_min"), cell_degrees), _cell(F.col("lon_max"), cell_degrees))).alias("cell_x"),
        )
        .groupBy("cell_y", "cell_x")
        .agg(F.array_sort(F.collect_list("box")).alias("boxes"))
    )


def cell_bound(zones: DataFrame, cell_degrees: float = DEFAULT_CELL_DEGREES) -> int:
    """Upper bound of the grid index size: the sum of the cells each box touches."""
    def span(lo: str, hi: str) -> Column:
        return _cell(F.col(hi), cell_degrees) - _cell(F.col(lo), cell_degrees) + 1

    total = zones.agg(F.sum(span("lat_min", "lat_max") * span("lon_min", "lon_max"))).first()[0]
    return int(total or 0)


def _containing(lat: Column, lon: Column):
    """Predicate on a box struct: the closed box holds (lat, lon)."""
    return lambda b: (b["lat_min"] <= lat) & (lat <= b["lat_max"]) & (b["lon_min"] <= lon) & (lon <= b["lon_max"])


def zone_tag(
    df: DataFrame,
    zones: DataFrame,
    lat: str = "lat",
    lon: str = "lon",
    out: str = "zone",
    cell_degrees: float = DEFAULT_CELL_DEGREES,
    fallback: str | None = UNKNOWN_ZONE,
) -> DataFrame:
    """Add `out`: the first box (by priority) containing (lat, lon), else `fallback`."""
    cells = zone_cells(zones, cell_degrees)
    if cell_bound(zones, cell_degrees) <= MAX_BROADCAST_CELLS:
        cells = F.broadcast(cells)
    la, lo = F.col(lat), F.col(lon)
    keyed = df.withColumn("cell_y", _cell(la, cell_degrees)).withColumn("cell_x", _cell(lo, cell_degrees))
    hit = F.try_element_at(F.filter(F.col("boxes"), _containing(la, lo)), F.lit(1))["zone"]
    return (
        keyed.join(cells, ["cell_y", "cell_x"], "left")
        .withColumn(out, F.coalesce(hit, F.lit(fallback)) if fallback is not None else hit)
        .drop("cell_y", "cell_x", "boxes")
    )


def zone_nearest(
    df: DataFrame,
    zones: DataFrame,
    lat: str = "lat",
    lon: str = "lon",
    out: str = "zone",
    cell_degrees: float = DEFAULT_CELL_DEGREES,
) -> DataFrame:
    """As zone_tag, but a point outside every box takes the nearest box centre.

    Distance is Euclidean in degrees; ties go to the lower priority number.
    A null coordinate gives Unknown.  The centres travel as one array, a
    scalar subquery over the zone table whose size is the number of zones.
    """
    tagged = zone_tag(df, zones, lat, lon, "_box_zone", cell_degrees, fallback=None)
    centres = zones.agg(
        F.collect_list(
            F.struct(
                ((F.col("lat_min") + F.col("lat_max")) / 2).alias("clat"),
                ((F.col("lon_min") + F.col("lon_max")) / 2).alias("clon"),
                F.col("priority"),
                F.col("zone"),
            )
        )
    ).scalar()
    la, lo = F.col(lat), F.col(lon)
    ranked = F.transform(
        F.col("_centres"),
        lambda c: F.struct(
            F.hypot(la - c["clat"], lo - c["clon"]).alias("d"), c["priority"].alias("p"), c["zone"].alias("z")
        ),
    )
    nearest = F.array_min(ranked)["z"]
    inside = F.col("_box_zone").isNotNull()
    return (
        tagged.withColumn("_centres", centres)
        .withColumn(
            out,
            F.when(la.isNull() | lo.isNull(), F.lit(UNKNOWN_ZONE))
            .when(inside, F.col("_box_zone"))
            .otherwise(F.coalesce(nearest, F.lit(UNKNOWN_ZONE))),
        )
        .drop("_box_zone", "_centres")
    )
