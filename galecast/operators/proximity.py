"""Storm-to-facility proximity as grid equi-joins.

A cross join of every storm point with every facility does not scale.
Instead both sides get grid cells: each point gets the one cell it lies in,
and each facility is replicated to every cell its search radius can touch.
The equi-join on the cell id is an ordinary shuffle (or broadcast, when the
planner measures the facility side as small) join, and the exact distance is
tested on the candidates only.  Cells hold a bounded area, so a storm that
sits over one area long hits a few cells; adaptive execution splits such
skewed join partitions.

Two metrics exist:

* ``haversine``: great-circle distance <= radius_km on a sphere; longitudes
  wrap at 180 degrees.
* ``mercator``: planar distance < radius_m between Web Mercator positions, as
  a buffer drawn on a projected map (no wrap).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from galecast.functions.geo import EARTH_RADIUS_KM, haversine_km, web_mercator_x, web_mercator_y
from galecast.functions.timefmt import week_start

DEFAULT_RADIUS_KM = 250.0
DEFAULT_RADIUS_M = 250_000.0
# Weeks or storms are dealt into so many parts, as the points of one region may be too many for a task.
REGION_PARTS = 16


def _finite(*cols):
    cond = F.lit(True)
    for c in cols:
        cond = cond & c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    return cond


def _sphere_cells(radius_km: float):
    """Cell size in degrees (360 / n, n whole), a quarter of the radius or a quarter degree if that is more."""
    n_lon = max(1, min(1440, int(360 // max(math.degrees(radius_km / EARTH_RADIUS_KM) / 4, 0.25))))
    return 360.0 / n_lon, n_lon


# Cell numbers are 64-bit: a garbled coordinate may be far off the globe.
def _lat_cell(lat, size):
    return F.floor((lat + 90.0) / size)


def _lon_cell(lon, size, n_lon):
    return F.pmod(F.floor((lon + 180.0) / size), F.lit(n_lon))


def _cells_within(df: DataFrame, lat, lon, radius_km: float, size: float, n_lon: int) -> DataFrame:
    """Repeats each row for every cell (``_cy``, ``_cx``) that its ``radius_km`` can touch."""
    reach = math.degrees(radius_km / EARTH_RADIUS_KM)
    margin = 1e-6
    lat_lo = _lat_cell(F.greatest(lat - reach - margin, F.lit(-90.0)), size)
    lat_hi = _lat_cell(F.least(lat + reach + margin, F.lit(90.0)), size)
    # Half-width in longitude of the spherical cap; the whole circle of
    # longitudes when the cap reaches a pole.
    sin_r = math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi / 2))
    ratio = F.lit(sin_r) / F.cos(F.radians(lat))
    polar = (F.abs(lat) + reach + margin >= 90.0) | (ratio >= 1.0)
    half = F.degrees(F.asin(F.least(ratio, F.lit(1.0)))) + margin
    lo_idx = F.floor((lon - half + 180.0) / size)
    hi_idx = F.floor((lon + half + 180.0) / size)
    all_lon = polar | (hi_idx - lo_idx + 1 >= n_lon)
    lon_cells = F.when(all_lon, F.sequence(F.lit(0).cast("long"), F.lit(n_lon - 1).cast("long"))).otherwise(
        F.transform(F.sequence(lo_idx, hi_idx), lambda i: F.pmod(i, F.lit(n_lon))))
    return (df.select("*", F.explode(F.sequence(lat_lo, lat_hi)).alias("_cy"), lon_cells.alias("_cxs"))
            .select("*", F.explode("_cxs").alias("_cx")).drop("_cxs"))


def _unit_vector(lat, lon):
    a, b = F.radians(lat), F.radians(lon)
    return (F.cos(a) * F.cos(b)).alias("x"), (F.cos(a) * F.sin(b)).alias("y"), F.sin(a).alias("z")


def _placed_points(points: DataFrame, point_cols, size: float, n_lon: int) -> DataFrame:
    return points.where(_finite(F.col("lat"), F.col("lon"))).select(
        *point_cols, F.col("lat").alias("_plat"), F.col("lon").alias("_plon"),
        _lat_cell(F.col("lat"), size).alias("_cy"), _lon_cell(F.col("lon"), size, n_lon).alias("_cx"))


def _placed_sites(sites: DataFrame, site_cols) -> DataFrame:
    return sites.where(_finite(F.col("lat"), F.col("lon")) & (F.abs("lat") <= 90.0)).select(
        *site_cols, F.col("lat").alias("_slat"), F.col("lon").alias("_slon"))


def proximity_pairs(points: DataFrame, sites: DataFrame, radius_km: float = DEFAULT_RADIUS_KM,
                    point_cols: tuple[str, ...] = ("storm_id", "pub_date"),
                    site_cols: tuple[str, ...] = ("refinery_id",)) -> DataFrame:
    """Every (point, site) pair with great-circle distance <= ``radius_km``.

    ``points`` and ``sites`` need ``lat`` and ``lon``; rows with a null or
    non-finite coordinate pair with nothing, nor do sites beyond a pole.  Returns ``point_cols``,
    ``site_cols`` and ``distance_km``.
    """
    size, n_lon = _sphere_cells(radius_km)
    st = _cells_within(_placed_sites(sites, site_cols), F.col("_slat"), F.col("_slon"), radius_km, size, n_lon)
    cand = _placed_points(points, point_cols, size, n_lon).join(st, ["_cy", "_cx"])
    dist = haversine_km(F.col("_plat"), F.col("_plon"), F.col("_slat"), F.col("_slon"))
    return (cand.withColumn("distance_km", dist).where(F.col("distance_km") <= radius_km)
            .select(*point_cols, *site_cols, "distance_km"))


def _site_blocks(sites: DataFrame, site_cols, size: float, n_lon: int) -> DataFrame:
    return _placed_sites(sites, site_cols).withColumns(
        {"_by": _lat_cell(F.col("_slat"), size), "_bx": _lon_cell(F.col("_slon"), size, n_lon)})


def _blocks_in_reach(sites: DataFrame, radius_km: float, size: float, n_lon: int) -> DataFrame:
    """For each block (cell that holds sites) the cells whose points may be in range of its sites.

    ``_all`` tells that every point of the cell is in range of every site of
    the block.  The rows are bounded by the area that sites cover.
    """
    # no position is farther from the middle of its cell
    slack = EARTH_RADIUS_KM * math.radians(size) / math.sqrt(2) * 1.01
    middle = lambda y, x: (F.least((F.col(y) + 0.5) * size - 90.0, F.lit(90.0)), (F.col(x) + 0.5) * size - 180.0)
    near = _cells_within(sites.select("_by", "_bx").distinct(), *middle("_by", "_bx"), radius_km + slack, size, n_lon)
    apart = haversine_km(*middle("_by", "_bx"), *middle("_cy", "_cx"))
    on_globe = (F.col("_cy") + 1) * size <= 180.0
    return near.withColumn("_all", on_globe & (apart + 2 * slack <= radius_km))


def _clusters(sites: DataFrame, size: float) -> DataFrame:
    """The sites of each block by cells of a quarter of its size: ``_mid`` (unit vector), ``_n``, ``_capacity`` and ``_sites``."""
    fine = size / 4
    cells = sites.withColumns({"_fy": _lat_cell(F.col("_slat"), fine), "_fx": F.floor((F.col("_slon") + 180.0) / fine)})
    middle = cells.withColumns({"_my": (F.col("_fy") + 0.5) * fine - 90.0, "_mx": (F.col("_fx") + 0.5) * fine - 180.0})
    return (middle.groupBy("_by", "_bx", "_my", "_mx").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("capacity_bpd").alias("_capacity"),
        F.collect_list(F.struct("_slat", "_slon", "capacity_bpd")).alias("_sites"))
        .withColumn("_mid", F.struct(*_unit_vector("_my", "_mx"))).drop("_my", "_mx"))


def _cluster_reach(radius_km: float, size: float):
    """Tests of a point's and a cluster's unit vectors: whether all of the cluster is in range, and whether some may be."""
    slack = EARTH_RADIUS_KM * math.radians(size / 4) / math.sqrt(2) * 1.01
    # squared distance straight through the globe
    limit = lambda km: (2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)) ** 2 if km > 0 else -1.0
    part = lambda p, m, c: (p[c] - m[c]) * (p[c] - m[c])
    apart = lambda p, m: part(p, m, "x") + part(p, m, "y") + part(p, m, "z")
    return (lambda p, m: apart(p, m) <= limit(radius_km - slack)), (lambda p, m: apart(p, m) <= limit(radius_km + slack))


def _vectors(table: pa.Table, lat: str, lon: str) -> np.ndarray:
    """Unit vector of each row's position."""
    a, b = np.radians(table[lat].to_numpy()), np.radians(table[lon].to_numpy())
    return np.column_stack([np.cos(a) * np.cos(b), np.cos(a) * np.sin(b), np.sin(a)])


class _Region:
    """The facilities of one region, in clusters of nearby ones."""

    def __init__(self, sites: pa.Table, radius_km: float):
        self.radius = min(radius_km / EARTH_RADIUS_KM, math.pi)
        # squared distance straight through the globe
        self.limit = (2 * math.sin(self.radius / 2)) ** 2 * (1 + 1e-12) if radius_km >= 0 else -1.0
        at = np.column_stack([sites["_slat"].to_numpy(), sites["_slon"].to_numpy()])
        cell = np.floor(at / max(math.degrees(self.radius) / 16, 0.01))
        _, self.cluster = np.unique(cell, axis=0, return_inverse=True)
        self.at, self.capacity = _vectors(sites, "_slat", "_slon"), sites["capacity_bpd"].to_numpy()
        total = lambda weights: np.bincount(self.cluster, weights)
        self.middle = np.column_stack([total(self.at[:, i]) for i in range(3)])
        self.middle /= np.linalg.norm(self.middle, axis=1, keepdims=True)
        apart = np.arccos(np.clip((self.at * self.middle[self.cluster]).sum(axis=1), -1, 1))
        self.spread = np.zeros(len(self.middle))
        np.maximum.at(self.spread, self.cluster, apart + 1e-7)  # more than the angles' rounding

    def reached(self, points: np.ndarray) -> np.ndarray:
        """Whether each facility is in range of any of ``points``; single ones are only tested in clusters on the edge."""
        blocks = lambda width: np.array_split(points, len(points) * width // (1 << 20) + 1)
        nearest = np.max([(block @ self.middle.T).max(axis=0) for block in blocks(len(self.middle)) if len(block)], axis=0)
        nearest = np.arccos(np.clip(nearest, -1, 1))
        whole = nearest + self.spread <= self.radius
        edge = ~whole & (nearest - self.spread <= self.radius)
        found = whole[self.cluster]
        if edge.any():
            single = np.flatnonzero(edge[self.cluster])
            touching = np.cos(np.minimum(self.radius + self.spread[edge], math.pi))
            for block in blocks(max(len(single), int(edge.sum()))):
                block = block[(block @ self.middle[edge].T >= touching).any(axis=1)]
                apart = sum((block[:, i, None] - self.at[None, single, i]) ** 2 for i in range(3))
                found[single] |= (apart <= self.limit).any(axis=0)
        return found


def _region_capacity(points: pa.Table, sites: pa.Table, by: tuple[str, ...], radius_km: float) -> pa.Table:
    """Number and capacity of a region's facilities in range, per value of ``by``."""
    code = np.zeros(points.num_rows, dtype=np.int64)
    for c in by:
        values = points[c].combine_chunks().dictionary_encode(null_encoding="encode")
        code = code * len(values.dictionary) + values.indices.to_numpy()
    order = np.argsort(code, kind="stable")
    starts = np.flatnonzero(np.diff(code[order], prepend=-1))
    at = _vectors(points, "_plat", "_plon")[order]
    counts, capacities = np.zeros(len(starts), dtype=np.int64), np.zeros(len(starts))
    if sites.num_rows:
        region = _Region(sites, radius_km)
        for i, (start, end) in enumerate(zip(starts, [*starts[1:], len(order)])):
            found = region.reached(at[start:end])
            counts[i], capacities[i] = found.sum(), region.capacity[found].sum()
    return (points.select(by).take(pa.array(order[starts])).append_column("n_facilities", pa.array(counts))
            .append_column("capacity_at_risk", pa.array(capacities)).filter(pa.array(counts > 0)))


def capacity_in_range(points: DataFrame, facilities: DataFrame, by: tuple[str, ...],
                      radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """Per value of ``by`` with a pair: n_facilities in range of any of its points, and their capacity_at_risk.

    Points and facilities grow together, so listing their pairs would grow
    with the product.  Instead each point goes to the few regions, twice its
    range wide, whose facilities it may reach.  There, facilities are tested
    by clusters, and singly only where the range of all points ends.
    """
    n_lon = max(1, min(180, int(360 // (2 * math.degrees(max(radius_km, 1.0) / EARTH_RADIUS_KM)))))
    size = 360.0 / n_lon
    region = ["_cy", "_cx", "_part"]
    sites = _placed_sites(facilities.where(F.col("refinery_id").isNotNull()), (F.col("capacity_bpd").cast("double"),)).withColumns(
        {"_cy": _lat_cell(F.col("_slat"), size), "_cx": _lon_cell(F.col("_slon"), size, n_lon)})
    placed = points.where(_finite(F.col("lat"), F.col("lon")) & (F.abs("lat") <= 90.0)).select(
        *by, F.col("lat").alias("_plat"), F.col("lon").alias("_plon"), F.pmod(F.hash(*by), F.lit(REGION_PARTS)).alias("_part"))
    near = _cells_within(placed, F.col("_plat"), F.col("_plon"), radius_km, size, n_lon).join(
        sites.select("_cy", "_cx").distinct(), ["_cy", "_cx"], "left_semi")
    spread = sites.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(REGION_PARTS - 1))))
    schema = StructType([*placed.select(*by).schema, StructField("n_facilities", LongType()), StructField("capacity_at_risk", DoubleType())])
    found = near.groupBy(*region).cogroup(spread.groupBy(*region)).applyInArrow(
        lambda left, right: _region_capacity(left, right, by, radius_km), schema)
    return found.groupBy(*by).agg(F.sum("n_facilities").alias("n_facilities"), F.sum("capacity_at_risk").alias("capacity_at_risk"))


def mercator_pairs(points: DataFrame, sites: DataFrame, radius_m: float = DEFAULT_RADIUS_M,
                   point_cols: tuple[str, ...] = ("storm_id", "pub_date"),
                   site_cols: tuple[str, ...] = ("refinery_id",)) -> DataFrame:
    """Every (point, site) pair whose Web Mercator planar distance is below
    ``radius_m``.  Cells are ``radius_m`` squares; each site is replicated to
    its 3 x 3 neighbourhood.  Returns ``point_cols``, ``site_cols`` and
    ``distance_m``."""
    px, py = web_mercator_x(F.col("lon")), web_mercator_y(F.col("lat"))
    pts = (points.select(*point_cols, px.alias("_px"), py.alias("_py"))
           .where(_finite(F.col("_px"), F.col("_py")))
           .withColumns({"_cx": F.floor(F.col("_px") / radius_m), "_cy": F.floor(F.col("_py") / radius_m)}))
    offsets = F.array(F.lit(-1), F.lit(0), F.lit(1))
    st = (sites.select(*site_cols, px.alias("_sx"), py.alias("_sy"))
          .where(_finite(F.col("_sx"), F.col("_sy")))
          .select("*", F.explode(offsets).alias("_dx")).select("*", F.explode(offsets).alias("_dy"))
          .withColumns({"_cx": F.floor(F.col("_sx") / radius_m) + F.col("_dx"),
                        "_cy": F.floor(F.col("_sy") / radius_m) + F.col("_dy")})
          .drop("_dx", "_dy"))
    cand = pts.join(st, ["_cx", "_cy"])
    dist = F.sqrt(F.pow(F.col("_px") - F.col("_sx"), 2) + F.pow(F.col("_py") - F.col("_sy"), 2))
    return (cand.withColumn("distance_m", dist).where(F.col("distance_m") < radius_m)
            .select(*point_cols, *site_cols, "distance_m"))


def _with_hits(tracks: DataFrame, sites: DataFrame, distance, in_range) -> DataFrame:
    """One row per (storm, site) in range, with ``hits``: its points in range and their ``distance``.

    ``tracks`` hold a storm's ``points`` near a block of sites, which its
    lifetime bounds.  So each pair is complete when it is made, and the pairs,
    which grow with storms times sites, are neither grouped nor shuffled.
    """
    near = F.filter(F.transform("points", lambda p: F.struct(distance(p).alias("distance"), p.alias("point"))),
                    lambda hit: in_range(hit["distance"]))
    # exploded, as the filter would otherwise compute all distances once more
    return (tracks.join(sites, ["_by", "_bx"]).select("storm_id", "refinery_id", F.explode(F.array(near)).alias("hits"))
            .where(F.size("hits") > 0))


def total_capacity(facilities: DataFrame) -> DataFrame:
    """One row: n_facilities and total_capacity (1.0 when none or zero)."""
    s = F.sum("capacity_bpd")
    return facilities.agg(
        F.count(F.lit(1)).alias("n_facilities"),
        F.when(s.isNull() | (s == 0), F.lit(1.0)).otherwise(s).alias("total_capacity"))


def weekly_capacity_at_risk(points: DataFrame, facilities: DataFrame,
                            radius_km: float = DEFAULT_RADIUS_KM, by: tuple[str, ...] = ()) -> DataFrame:
    """Per week with a pair, and value of ``by``: distinct facilities in range, their
    capacity and its share of total capacity.  A facility counts once a week."""
    weekly = points.withColumn("week", week_start(F.col("pub_date")))
    total = total_capacity(facilities).select("total_capacity").scalar()
    return (capacity_in_range(weekly, facilities, ("week", *by), radius_km)
            .withColumn("refinery_capacity_at_risk_pct", F.col("capacity_at_risk") / total))


def storm_capacity_exposure(points: DataFrame, facilities: DataFrame,
                            radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """Per storm with a pair: facilities ever in range, their capacity (each
    once), its share of total capacity and the first time in range."""
    size, n_lon = _sphere_cells(radius_km)
    sites = _site_blocks(facilities.where(F.col("refinery_id").isNotNull()), ("capacity_bpd",), size, n_lon)
    near = _blocks_in_reach(sites, radius_km, size, n_lon)
    # a cell wholly in range of some block needs no test of its points
    cells = near.groupBy("_cy", "_cx").agg(F.max("_all").alias("_sure"))
    placed = _placed_points(points, ("storm_id", "pub_date"), size, n_lon).join(cells, ["_cy", "_cx"])
    covers, touches = _cluster_reach(radius_km, size)
    at, middle = F.col("_at"), F.col("_mid")
    hit = F.exists("_sites", lambda s: haversine_km(F.col("_plat"), F.col("_plon"), s["_slat"], s["_slon"]) <= radius_km)
    tested = (placed.where(~F.col("_sure")).withColumn("_at", F.struct(*_unit_vector("_plat", "_plon"))).join(near, ["_cy", "_cx"])
              .join(_clusters(sites, size), ["_by", "_bx"]).where(covers(at, middle) | (touches(at, middle) & hit)))
    first = (placed.where("_sure").select("storm_id", "pub_date").unionByName(tested.select("storm_id", "pub_date"))
             .groupBy(F.col("storm_id").alias("_storm")).agg(F.min("pub_date").alias("first_in_range")))
    total = total_capacity(facilities).select("total_capacity").scalar()
    return (capacity_in_range(points, facilities, ("storm_id",), radius_km)
            .join(first, F.col("storm_id").eqNullSafe(F.col("_storm")))
            .select("storm_id", "n_facilities", "capacity_at_risk",
                    (F.col("capacity_at_risk") / total).alias("share"), "first_in_range"))


def track_buffer_facilities(points: DataFrame, facilities: DataFrame, storm_id: str,
                            radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Facilities inside the projected buffer around one storm's points."""
    one = points.where(F.col("storm_id") == storm_id)
    pairs = mercator_pairs(one, facilities, radius_m)
    return pairs.select("refinery_id").distinct()


def _planar_block(radius_m: float) -> float:
    """Width of a block of sites: the range, and a little more so that rounding puts no site in range two blocks away.

    Narrower blocks would send many more copies of each point through the shuffle.
    """
    return radius_m * (1 + 1e-9)


def _planar_neighbours(sites: DataFrame) -> DataFrame:
    """The 9 cells (``_cx``, ``_cy``) whose points may be in range of the sites of each block (``_bx``, ``_by``)."""
    steps = F.sequence(F.lit(-1), F.lit(1))
    return (sites.select("_bx", "_by").distinct().select("*", F.explode(steps).alias("_dx")).select("*", F.explode(steps).alias("_dy"))
            # a garbled coordinate may lie in the last cell that has a number
            .select("_bx", "_by", F.try_add("_bx", "_dx").alias("_cx"), F.try_add("_by", "_dy").alias("_cy")))


def storm_facility_exposure(points: DataFrame, facilities: DataFrame,
                            radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Every (storm, facility) pair within the projected buffer, with the
    number of the storm's points in range and the smallest distance."""
    size = _planar_block(radius_m)
    x, y = web_mercator_x(F.col("lon")), web_mercator_y(F.col("lat"))
    cell = lambda c: F.floor(F.col(c) / size)
    placed = points.select("storm_id", x.alias("x"), y.alias("y")).where(_finite(F.col("x"), F.col("y")))
    sites = facilities.select("refinery_id", x.alias("_sx"), y.alias("_sy")).where(_finite(F.col("_sx"), F.col("_sy"))).withColumns(
        {"_bx": cell("_sx"), "_by": cell("_sy")})
    near = _planar_neighbours(sites)
    tracks = (placed.withColumns({"_cx": cell("x"), "_cy": cell("y")}).join(near, ["_cx", "_cy"])
              .groupBy("storm_id", "_bx", "_by").agg(F.collect_list(F.struct("x", "y")).alias("points")))
    planar = lambda p: F.sqrt(F.pow(p["x"] - F.col("_sx"), 2) + F.pow(p["y"] - F.col("_sy"), 2))
    return _with_hits(tracks, sites, planar, lambda d: d < radius_m).select(
        "storm_id", "refinery_id", F.size("hits").cast("long").alias("n_points"), F.array_min("hits.distance").alias("min_distance_m"))


def storm_first_contact(points: DataFrame, facilities: DataFrame,
                        radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """Per (storm, facility) ever within ``radius_km``: the first point time in
    range and the storm's wind then, the strongest wind while in range, the
    closest distance and the number of points in range.

    ``points`` hold one row per (storm_id, pub_date).
    """
    size, n_lon = _sphere_cells(radius_km)
    sites = _site_blocks(facilities, ("refinery_id",), size, n_lon)
    placed = _placed_points(points.where(F.col("pub_date").isNotNull()), ("storm_id", "pub_date", "wind_speed_kt"), size, n_lon)
    # straight through the globe, as that takes three subtractions and no angles
    point = F.struct("pub_date", "wind_speed_kt", *_unit_vector("_plat", "_plon"))
    tracks = (placed.select("storm_id", "_cy", "_cx", point.alias("point"))
              .join(_blocks_in_reach(sites, radius_km, size, n_lon).drop("_all"), ["_cy", "_cx"])
              .groupBy("storm_id", "_by", "_bx").agg(F.collect_list("point").alias("points")))
    sites = sites.select("refinery_id", "_by", "_bx", F.struct(*_unit_vector("_slat", "_slon")).alias("_site"))
    part = lambda p, c: (p[c] - F.col("_site")[c]) * (p[c] - F.col("_site")[c])
    apart = lambda p: part(p, "x") + part(p, "y") + part(p, "z")
    limit = (2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)) ** 2 * (1 + 1e-12)
    closest = 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(F.array_min("hits.distance")) / 2, F.lit(1.0)))
    first = F.array_min(F.transform("hits", lambda hit: F.struct(hit["point"]["pub_date"], hit["point"]["wind_speed_kt"].alias("wind"))))
    return _with_hits(tracks, sites, apart, lambda d: d <= limit).select(
        "storm_id", "refinery_id", F.array_min("hits.point.pub_date").alias("first_contact"), first["wind"].alias("wind_at_contact_kt"),
        F.array_max("hits.point.wind_speed_kt").alias("peak_wind_in_range_kt"), closest.alias("closest_km"),
        F.size("hits").cast("long").alias("n_points"))
