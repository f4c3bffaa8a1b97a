"""The nearest-venue search against comparing all pairs, on places made up for the test."""

from __future__ import annotations

import math
import random

from tapline.operators.venues import nearest_venues


def _km(a, b):
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    u, v = ((math.cos(m) * math.cos(n), math.cos(m) * math.sin(n), math.sin(m)) for m, n in ((p, q), (r, s)))
    return 2 * 6371 * math.atan2(math.dist(u, v), math.dist(u, [-c for c in v]))


def test_nearest_venues_match_all_pairs(spark):
    rng = random.Random(3)
    places = [(round(rng.gauss(48, 0.02), 4), round(rng.gauss(11, 0.02), 4)) for _ in range(80)]
    places += [(0.0, 179.95), (0.0, -179.95), (-80.0, 5.0), (10.0, 20.0), (10.0, 20.002), (10.0, 19.998), (89.9, 0.0), (89.9, 180.0)]
    points = [(f"v{n:03}", *p) for n, p in enumerate(places)] + [(f"w{n}", 50.0, 8.0) for n in range(5)] + [("v001", -30.0, -60.0)]
    odd = [(None, 1.0, 1.0), ("x1", None, 1.0), ("x2", math.nan, 1.0), ("x3", 91.0, 1.0), ("x4", 1.0, -181.0), points[0]]
    schema = "id string, latitude double, longitude double"
    got = {tuple(r)[:3]: (r.nearest_id, r.distance_km) for r in nearest_venues(spark.createDataFrame(points + odd, schema)).collect()}
    assert set(got) == set(points)
    for point in points:
        others = [(_km(point[1:], o[1:]), o[0]) for o in points if o[0] != point[0]]
        least = min(others)[0]
        assert got[point][0] == min(i for km, i in others if km < least + 1e-6), point
        assert abs(got[point][1] - least) < 1e-6
    one = nearest_venues(spark.createDataFrame([("a", 1.0, 2.0), ("a", 3.0, 4.0)], schema)).collect()
    assert [(r.nearest_id, r.distance_km) for r in one] == [(None, None)] * 2
