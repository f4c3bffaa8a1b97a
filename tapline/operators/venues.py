"""Venues that are registered under several ids, and venues near each other."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapline.operators.components import components
from tapline.session import cut_lineage, join_small


def name_key(name: Column) -> Column:
    """A name without case (of A to Z), white space, marks and other letters."""
    return F.regexp_replace(F.translate(name, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), "[^a-z0-9]", "")


def _links(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Link each id to the smallest one with equal ``keys``: one link per id, however many share them."""
    first = rows.groupBy(*keys).agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    return rows.join(first, keys).where("id <> first").select("id", "first")


def link_venues(venues: DataFrame) -> DataFrame:
    """Per id: ``venue_id``, the smallest id of its venue, and ``n_ids``, how many ids that has.

    Ids belong together when both coordinates are equal and finite, or when the
    postal code and the key of the name are equal and not empty; chains count.
    """
    def finite(c: str) -> Column:
        return F.abs(F.col(c)) < float("inf")  # NaN is larger than infinity

    places = venues.where(finite("latitude") & finite("longitude")).select("id", "latitude", "longitude")
    names = venues.select("id", "postal_code", name_key(F.col("name")).alias("key")).where("postal_code <> '' and key <> ''")
    links = _links(places, ["latitude", "longitude"]).unionByName(_links(names, ["postal_code", "key"]))
    named = venues.select("id").join(components(links), "id", "left").select("id", F.coalesce("component", "id").alias("venue_id"))
    return named.join(named.groupBy("venue_id").agg(F.count("*").alias("n_ids")), "venue_id").select("id", "venue_id", "n_ids")


EARTH_KM = 6371.0
#: Distances that differ by less than a millimetre are equal.
SAME_KM = 1e-6
#: Edges of the cells searched one after the other; each is eight times the one before.
CELL_KM = [0.01 * 8**n for n in range(6)]


def _located(places: DataFrame) -> DataFrame:
    """Add each place's position in space, in kilometres from the centre of the earth."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return places.withColumns({
        "x": F.cos(lat) * F.cos(lon) * EARTH_KM, "y": F.cos(lat) * F.sin(lon) * EARTH_KM, "z": F.sin(lat) * EARTH_KM})


def _arc_km() -> Column:
    """The way over ground between the places ``p`` and ``q``; exact for close and for opposite ones."""
    def length(sign: int) -> Column:
        return F.sqrt(sum(((F.col(f"p.{c}") + sign * F.col(f"q.{c}")) ** 2 for c in "xyz"), F.lit(0.0)))

    return 2 * EARTH_KM * F.atan2(length(-1), length(1))


def _closest(pairs: DataFrame, within: float) -> DataFrame:
    """For each place ``p`` the smallest id among the closest places ``q`` of other ids, if they are near enough."""
    other = F.when(F.col("q.first") != F.col("p.first"), F.col("q.first")).otherwise(F.col("q.second"))
    pairs = pairs.select("p.latitude", "p.longitude", other.alias("other"), _arc_km().alias("km")).where("other is not null")
    least = pairs.groupBy("latitude", "longitude").agg(F.min("km").alias("least")).where(F.col("least") + SAME_KM <= within)
    ties = pairs.join(least, ["latitude", "longitude"]).where(F.col("km") < F.col("least") + SAME_KM)
    return ties.groupBy("latitude", "longitude").agg(F.min("other").alias("nearest_id"), F.min("least").alias("distance_km"))


def nearest_venues(venues: DataFrame) -> DataFrame:
    """Per located venue (``id``, ``latitude``, ``longitude``): the nearest venue with
    another id and its great-circle distance, both NULL where there is none.

    Ids that share a place are settled by the place's two smallest ids. Every other
    place looks into the cells around its own, and again with larger cells where
    these are empty. Places that look into large cells are thus far from each
    other, and few: over the whole earth fewer than 7,000 can have no neighbour within
    the largest cell's edge. Those are compared with all places.
    """
    points = venues.where("id is not null and latitude between -90 and 90 and longitude between -180 and 180").select(
        "id", "latitude", "longitude").distinct()
    at = ["latitude", "longitude"]
    first = points.groupBy(*at).agg(F.min("id").alias("first"))
    second = points.join(first, at).where("id <> first").groupBy(*at).agg(F.min("id").alias("second"))
    places = cut_lineage(_located(first.join(second, at, "left")))
    shared = places.where("second is not null")
    alone, found = places.where("second is null"), []
    for edge in CELL_KM:
        cell = [F.floor(F.col(c) / edge) for c in "xyz"]
        around = [F.explode(F.array(*[F.lit(n) for n in (-1, 0, 1)])) for _ in "xyz"]
        seekers = alone.select(F.struct("*").alias("p"), *[c.alias(n) for c, n in zip(cell, "abc")])
        for name, step in zip("abc", around):
            seekers = seekers.withColumn("step", step).withColumn(name, F.col(name) + F.col("step")).drop("step")
        held = places.select(F.struct("*").alias("q"), *[c.alias(n) for c, n in zip(cell, "abc")])
        found.append(cut_lineage(_closest(seekers.join(held, ["a", "b", "c"]), edge)))
        alone = cut_lineage(alone.join(found[-1], at, "left_anti"))
    everywhere = places.select(F.struct("*").alias("q")).join(F.broadcast(alone.select(F.struct("*").alias("p"))))
    found.append(_closest(everywhere, float("inf")))
    nearest = reduce(DataFrame.unionByName, found)
    lonely = points.join(shared.select(*at), at, "left_anti").join(nearest, at, "left").select(
        "id", *at, "nearest_id", F.when(F.col("distance_km") < SAME_KM, 0.0).otherwise(F.col("distance_km")).alias("distance_km"))
    together = points.join(shared.select(*at, "first", "second"), at).select(
        "id", *at, F.when(F.col("id") == F.col("first"), F.col("second")).otherwise(F.col("first")).alias("nearest_id"), F.lit(0.0).alias("distance_km"))
    return lonely.unionByName(together)


#: Cells per degree in which the values of a group are first counted to find their median.
_CELLS = 100


def _medians(values: DataFrame, keys: list[str]) -> DataFrame:
    """Per group of ``keys``: the smallest ``value`` that at least half of its values do not exceed.

    Values are counted in cells of a hundredth of a degree first. Only the cell that
    holds the median is then looked at value by value, so no task sees a whole group.
    """
    cell = F.floor(F.col("value") * _CELLS).alias("cell")
    groups = Window.partitionBy(*keys)
    so_far = groups.orderBy("cell").rowsBetween(Window.unboundedPreceding, 0)
    cells = values.groupBy(*keys, cell).agg(F.count("*").alias("n")).select(
        *keys, "cell", (F.ceil(F.sum("n").over(groups) / 2) - F.sum("n").over(so_far) + F.col("n")).alias("rank"), "n")
    middle = cells.where("rank between 1 and n").drop("n")
    inside = values.select(*keys, "value", cell).join(middle, [*keys, "cell"]).groupBy(*keys, "rank", "value").agg(F.count("*").alias("n"))
    up_to = F.sum("n").over(groups.orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
    return inside.withColumn("up_to", up_to).where("up_to >= rank").groupBy(*keys).agg(F.min("value").alias("value"))


def locate_venues(venues: DataFrame) -> DataFrame:
    """Estimate a location for every venue that has no valid one.

    It is the median latitude and longitude of the located venues of its city
    (``basis`` ``city``) or, without any, of its state (``state``); ``n_used`` is
    their number. Names compare exactly, and a missing one matches nothing. Venues
    on both sides of the date line are measured across it. Without a located venue
    in the state, the estimate is NULL. ``venues`` itself is not changed.
    """
    located = F.coalesce(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180), F.lit(False))
    named = lambda *names: reduce(and_, (F.coalesce(F.col(n) != "", F.lit(False)) for n in names))
    # A key is a place's names as one value: a state's key has no city.
    city = F.when(named("country", "state", "city"), F.to_json(F.array("country", "state", "city")))
    state = F.when(named("country", "state"), F.to_json(F.array("country", "state")))
    rows = venues.withColumns({"in_city": city, "in_state": state})
    lost = rows.where(~located).select("id", "country", "state", "city", "in_city", "in_state")
    wanted = lost.select(F.explode(F.array("in_city", "in_state")).alias("place")).where("place is not null").distinct()
    known = rows.where(located).select(F.explode(F.array("in_city", "in_state")).alias("place"), "latitude", "longitude")
    known = cut_lineage(join_small(known, wanted, "place", "left_semi"))
    sizes = cut_lineage(known.groupBy("place").agg(
        F.count("*").alias("n_used"), ((F.min("longitude") < -90) & (F.max("longitude") > 90)).alias("across")))
    east = F.when(F.col("across") & (F.col("longitude") < 0), F.col("longitude") + 360).otherwise(F.col("longitude"))
    axes = join_small(known, sizes, "place").select("place", F.explode(F.create_map(
        F.lit("latitude"), F.col("latitude"), F.lit("longitude"), east)).alias("axis", "value"))
    found = _medians(axes, ["place", "axis"]).groupBy("place").agg(
        *[F.max(F.when(F.col("axis") == a, F.col("value"))).alias(a) for a in ("latitude", "longitude")]).join(sizes.drop("across"), "place")
    found = cut_lineage(found.withColumn("longitude", F.when(F.col("longitude") > 180, F.col("longitude") - 360).otherwise(F.col("longitude"))))

    def of(place: str) -> DataFrame:
        return found.select(F.col("place").alias(f"in_{place}"), F.struct(F.lit(place).alias("basis"), "n_used", "latitude", "longitude").alias(f"by_{place}"))

    best = F.coalesce("by_city", "by_state")
    return join_small(join_small(lost, of("city"), "in_city", "left"), of("state"), "in_state", "left").withColumn("best", best).select(
        "id", "country", "state", "city", "best.basis", F.coalesce("best.n_used", F.lit(0)).cast("long").alias("n_used"), "best.latitude", "best.longitude")
