"""Grid joins equal brute force, at the antimeridian and near the poles too."""

import math
import random

import pytest
from pyspark.sql import functions as F

from galecast.operators import proximity


def haversine(lat1, lon1, lat2, lon2):
    """Kilometres between two points on a sphere of 6371 km, by the angle between their unit vectors."""
    def vector(lat, lon):
        lat, lon = math.radians(lat), math.radians(lon)
        return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)
    return 6371.0 * 2 * math.asin(min(1.0, math.dist(vector(lat1, lon1), vector(lat2, lon2)) / 2))


def _points(spark, rows):
    return spark.createDataFrame(rows, "storm_id string, pub_date timestamp, lat double, lon double")


def _sites(spark, rows):
    return spark.createDataFrame(rows, "refinery_id string, lat double, lon double, capacity_bpd double")


def _random_case(seed, n_pts=400, n_sites=120):
    import datetime as dt
    rnd = random.Random(seed)
    pts, sites = [], []
    for i in range(n_pts):
        lat = rnd.choice([rnd.uniform(-90, 90), rnd.uniform(85, 90), rnd.uniform(-90, -85), rnd.uniform(20, 35)])
        lon = rnd.choice([rnd.uniform(-180, 180), rnd.uniform(178, 180), rnd.uniform(-180, -178), rnd.uniform(-100, -80)])
        pts.append((f"S{i % 17}", dt.datetime(2020, 1, 1) + dt.timedelta(hours=i), lat, lon))
    for j in range(n_sites):
        lat = rnd.choice([rnd.uniform(-90, 90), rnd.uniform(86, 90), rnd.uniform(20, 35)])
        lon = rnd.choice([rnd.uniform(-180, 180), rnd.uniform(179, 181), rnd.uniform(-100, -80)])
        sites.append((f"R{j}", lat, lon, 1000.0 + j))
    # Odd rows, made up for the test: null and repeated coordinates.
    pts.append(("S_null", dt.datetime(2020, 2, 1), None, -90.0))
    sites.append(("R_null", None, -90.0, 5.0))
    sites.append(("R_dup", sites[0][1], sites[0][2], 7.0))
    return pts, sites


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("radius", [250.0, 600.0])
def test_haversine_grid_equals_brute_force(spark, seed, radius):
    pts, sites = _random_case(seed)
    got = {(r.storm_id, r.pub_date, r.refinery_id)
           for r in proximity.proximity_pairs(_points(spark, pts), _sites(spark, sites), radius).collect()}
    want = set()
    for p in pts:
        for s in sites:
            if None in (p[2], p[3], s[1], s[2]):
                continue
            d = haversine(p[2], p[3], s[1], s[2])
            if d <= radius * (1 - 1e-9):
                want.add((p[0], p[1], s[0]))
            elif d <= radius * (1 + 1e-9):
                got.discard((p[0], p[1], s[0]))
    assert want <= got and got <= want | set()


@pytest.mark.parametrize("seed", [3, 4])
def test_mercator_grid_equals_brute_force(spark, seed):
    pts, sites = _random_case(seed)
    pts = [p for p in pts if p[2] is None or abs(p[2]) < 89]
    sites = [s for s in sites if s[1] is None or abs(s[1]) < 89]
    got = {(r.storm_id, r.refinery_id, r.n_points)
           for r in proximity.storm_facility_exposure(_points(spark, pts), _sites(spark, sites)).collect()}
    R = 6378137.0

    def proj(lat, lon):
        return R * math.radians(lon), R * math.log(math.tan(math.pi / 4 + math.radians(lat) / 2))

    counts = {}
    for p in pts:
        for s in sites:
            if None in (p[2], p[3], s[1], s[2]):
                continue
            (x1, y1), (x2, y2) = proj(p[2], p[3]), proj(s[1], s[2])
            if math.hypot(x1 - x2, y1 - y2) < 250_000.0:
                counts[(p[0], s[0])] = counts.get((p[0], s[0]), 0) + 1
    assert got == {(k[0], k[1], v) for k, v in counts.items()}


def test_capacity_share_laws(spark):
    pts, sites = _random_case(5)
    points, facs = _points(spark, pts), _sites(spark, sites)
    small = {r.week: r.refinery_capacity_at_risk_pct
             for r in proximity.weekly_capacity_at_risk(points, facs, 250.0).collect()}
    large = {r.week: r.refinery_capacity_at_risk_pct
             for r in proximity.weekly_capacity_at_risk(points, facs, 500.0).collect()}
    for week, share in small.items():
        assert 0 < share <= 1
        assert large[week] >= share


def test_proximity_plan_has_no_cartesian_product(spark):
    pts, sites = _random_case(6, 20, 10)
    plan = proximity.proximity_pairs(_points(spark, pts), _sites(spark, sites))._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def brute_first_contact(pts, sites, radius):
    """(storm, facility) -> (first time, wind then, peak wind, closest, n) by loops."""
    out = {}
    for storm, when, lat, lon, wind in pts:
        if None in (when, lat, lon):
            continue
        for rid, slat, slon, _ in sites:
            if None in (slat, slon):
                continue
            d = haversine(lat, lon, slat, slon)
            if d > radius:
                continue
            key = (storm, rid)
            first, w0, peak, close, n = out.get(key, (when, wind, None, d, 0))
            if when < first:
                first, w0 = when, wind
            elif when == first:
                w0 = wind
            peak = wind if peak is None else (peak if wind is None else max(peak, wind))
            out[key] = (first, w0, peak, min(close, d), n + 1)
    return out


@pytest.mark.parametrize("seed", [5, 6])
def test_first_contact_equals_brute_force(spark, seed):
    import datetime as dt
    rnd = random.Random(seed)
    pts, sites = _random_case(seed)
    pts = [p + (rnd.choice([None, 35, 60, 95, 130]),) for p in pts]
    # Odd rows, made up for the test: a point without a time.
    pts.append(("S1", None, sites[0][1], sites[0][2], 200))
    pts.append(("S2", dt.datetime(2019, 1, 1), sites[1][1], sites[1][2], None))
    df = spark.createDataFrame(pts, "storm_id string, pub_date timestamp, lat double, lon double, wind_speed_kt int")
    got = {(r.storm_id, r.refinery_id): (r.first_contact, r.wind_at_contact_kt, r.peak_wind_in_range_kt,
                                         r.closest_km, r.n_points)
           for r in proximity.storm_first_contact(df, _sites(spark, sites), 400.0).collect()}
    want = brute_first_contact(pts, sites, 400.0)
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert g[:3] == w[:3] and g[4] == w[4] and math.isclose(g[3], w[3], rel_tol=1e-9, abs_tol=1e-9)


def test_garbled_coordinates_pair_with_nothing(spark):
    import datetime as dt
    # Made-up garbled coordinates: digits run together, as in 93000000000000W.
    far = [(29.8, -93e12), (29e15, -93.3), (1e300, 1e300), (-1e300, -1e300)]
    pts = _points(spark, [(f"P{i}", dt.datetime(2030, 1, 1), *at) for i, at in enumerate([(29.8, -93.3), *far])])
    sites = _sites(spark, [(f"R{i}", *at, 1.0) for i, at in enumerate([(29.7, -93.2), *far])])
    near = proximity.proximity_pairs(pts, sites).where("storm_id = 'P0' OR refinery_id = 'R0'").collect()
    assert [(r.storm_id, r.refinery_id) for r in near] == [("P0", "R0")]
    assert [(r.storm_id, r.refinery_id) for r in proximity.storm_facility_exposure(pts, sites).where("refinery_id = 'R0'").collect()] == [("P0", "R0")]


def test_a_point_is_copied_to_few_blocks_of_facilities(spark):
    size = proximity._planar_block(250_000.0)
    every_25_km = spark.range(40).select((F.col("id") * 25_000.0).alias("x")).join(spark.range(40).select((F.col("id") * 25_000.0).alias("y")))
    sites = every_25_km.select(F.floor(F.col("x") / size).alias("_bx"), F.floor(F.col("y") / size).alias("_by"))
    copies = proximity._planar_neighbours(sites).groupBy("_cx", "_cy").count()
    assert copies.agg(F.max("count")).first()[0] == 9


@pytest.mark.parametrize("exposure", [proximity.storm_first_contact, proximity.storm_facility_exposure])
def test_storm_and_facility_pairs_are_not_shuffled(spark, exposure):
    pts, sites = _random_case(7, 20, 10)
    points = _points(spark, pts).withColumn("wind_speed_kt", F.lit(50))
    plan = exposure(points, _sites(spark, sites))._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Join") < plan.index("Exchange")


@pytest.mark.parametrize("radius", [20.0, 250.0, 600.0])
def test_capacity_in_range_counts_each_facility_once(spark, radius):
    rnd = random.Random(8)
    pts, sites = _random_case(8)
    # close together, so that whole blocks are in range of a cell
    pts += [(rnd.choice(["S1", None]), p[1], rnd.uniform(28, 30), rnd.uniform(-95, -92)) for p in pts[:200]]
    sites += [(f"D{i}", rnd.uniform(26, 32), rnd.uniform(-97, -90), 10.0 + i) for i in range(200)]
    found, first = {}, {}
    for storm, when, lat, lon in pts:
        for rid, slat, slon, capacity in sites:
            if None not in (lat, slat) and haversine(lat, lon, slat, slon) <= radius:
                found.setdefault(storm, {})[rid] = capacity
                first[storm] = min(when, first.get(storm, when))
    want = {storm: (len(near), sum(near.values())) for storm, near in found.items()}
    points, facilities = _points(spark, pts), _sites(spark, sites)
    got = {r.storm_id: (r.n_facilities, r.capacity_at_risk) for r in proximity.capacity_in_range(points, facilities, ("storm_id",), radius).collect()}
    assert got == want
    rows = proximity.storm_capacity_exposure(points, facilities, radius).collect()
    assert {r.storm_id: (r.n_facilities, r.capacity_at_risk, r.first_in_range) for r in rows} == {s: (*want[s], first[s]) for s in want}


@pytest.mark.parametrize("measure", [proximity.weekly_capacity_at_risk, proximity.storm_capacity_exposure])
def test_capacity_does_not_list_pairs_of_points_and_facilities(spark, measure):
    pts, sites = _random_case(9, 20, 10)
    plan = measure(_points(spark, pts), _sites(spark, sites))._jdf.queryExecution().optimizedPlan().toString()
    # a join that tests distances, other than to any of a list, makes a row for each point and facility
    assert not [line for line in plan.splitlines() if "Join" in line and "ASIN(" in line.partition("exists(")[0]]


def test_capacity_in_range_gathers_no_points_for_each_block_of_facilities(spark):
    pts, sites = _random_case(9, 20, 10)
    plan = proximity.weekly_capacity_at_risk(_points(spark, pts), _sites(spark, sites))._jdf.queryExecution().optimizedPlan().toString()
    assert "collect_list" not in plan


def test_capacity_in_range_of_many_points_in_one_week(spark):
    import datetime as dt
    rnd = random.Random(10)
    pts = [(f"S{i}", dt.datetime(2030, 1, 1), rnd.uniform(24, 27), rnd.uniform(-95, -90)) for i in range(20_000)]
    sites = [(f"R{i}", rnd.uniform(26, 31), rnd.uniform(-97, -88), 1.0 + i) for i in range(60)]
    want = {rid for rid, slat, slon, _ in sites if any(haversine(p[2], p[3], slat, slon) <= 250.0 for p in pts)}
    row, = proximity.capacity_in_range(_points(spark, pts).withColumn("week", F.col("pub_date").cast("date")), _sites(spark, sites), ("week",)).collect()
    assert 0 < row.n_facilities < len(sites)
    assert (row.n_facilities, row.capacity_at_risk) == (len(want), sum(s[3] for s in sites if s[0] in want))
