"""Graph operators on edge tables: connected components and proximity links."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cirrus.functions.arithmetic import EARTH_RADIUS_MI, KM_PER_MILE, haversine_distance
from cirrus.session import discard, new_work_path, stage_at, stage_table

HALF_WAY_ROUND_KM = 20100.0  # no two points of the earth are further apart


class _Steps:
    """Tables of an iteration: each is written and read back, and replaced ones are deleted.

    Reading a written table keeps lineage short and gives the optimiser true sizes.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._paths: dict[str, str] = {}

    def put(self, name: str, df: DataFrame) -> DataFrame:
        path = new_work_path(self._spark, f"components-{name}")
        table = stage_at(df, path)
        old = self._paths.get(name)
        self._paths[name] = path
        if old:
            discard(self._spark, old)
        return table

    def drop(self, *names: str) -> None:
        discard(self._spark, *[self._paths.pop(n) for n in names if n in self._paths])


def link_labels(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every node that has a link.

    Each round hooks every node to its smallest neighbour, follows those hooks to their roots by
    pointer jumping, and replaces the links by links between different roots. After two rounds
    each remaining root has taken in another one, so rounds grow with the logarithm of the
    number of nodes, whatever the shape of the graph. Joins read written tables on both sides,
    which lets adaptive execution split the rows of a hub. Self-links and NULL ends are ignored.
    """
    steps = _Steps(edges.sparkSession)

    def between(a: Column, b: Column) -> list[Column]:
        return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]

    links = steps.put("links", edges.where(F.col(src) != F.col(dst)).select(*between(F.col(src), F.col(dst))).distinct())
    labels = None
    while labels is None or not links.isEmpty():
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooks = steps.put("hooks", ends.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("to")).select(
            "id", F.least("id", "to").alias("component"), F.lit(True).alias("moved")))
        while not hooks.where("moved").isEmpty():
            above = hooks.select(F.col("id").alias("component"), F.col("component").alias("next"))
            hooks = steps.put("hooks", hooks.join(above, "component").select(
                "id", F.col("next").alias("component"), (F.col("next") != F.col("component")).alias("moved")))
        roots = hooks.select("id", "component")
        if labels is None:
            labels = steps.put("labels", roots)
        else:
            onward = roots.select(F.col("id").alias("component"), F.col("component").alias("next"))
            labels = steps.put("labels", labels.join(onward, "component", "left").select(
                "id", F.coalesce("next", "component").alias("component")))
        left = roots.select(F.col("id").alias("a"), F.col("component").alias("ra"))
        right = roots.select(F.col("id").alias("b"), F.col("component").alias("rb"))
        links = steps.put("links", links.join(left, "a").join(right, "b").where("ra != rb").select(
            *between(F.col("ra"), F.col("rb"))).distinct())
    steps.drop("links", "hooks")
    return labels


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "id", src: str = "src", dst: str = "dst") -> DataFrame:
    """Labels every node with the smallest node id of its connected component (``component``)."""
    labels = link_labels(edges, src, dst).withColumnRenamed("id", node)
    return nodes.select(node).distinct().join(labels, node, "left").select(
        node, F.coalesce("component", node).alias("component"))


def _unit_grid(lat: Column, lon: Column, cell_km: float) -> list[Column]:
    """Cell of a point's position in 3-D space on a sphere of the distance radius.

    The straight-line distance between two points never exceeds their great-circle distance,
    so points within ``cell_km`` of each other lie in the same or an adjacent cell.
    """
    radius = EARTH_RADIUS_MI * KM_PER_MILE
    la, lo = F.radians(lat), F.radians(lon)
    xyz = [F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)]
    return [F.floor(F.lit(radius) * c / F.lit(cell_km)).cast("long") for c in xyz]


def proximity_links(points: DataFrame, max_km: float, id_col: str = "id", lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Every pair of points (``a`` < ``b``) within ``max_km`` great-circle kilometres, with ``km``.

    Candidates come only from the 27 neighbouring cells of a 3-D grid of ``max_km`` cells, so
    the work grows with the number of nearby pairs, not with the square of the point count.
    The test is exact: no pair within the distance is missed and none beyond it is kept.
    """
    cells = _unit_grid(F.col(lat), F.col(lon), max_km)
    base = points.select(F.col(id_col).alias("id"), F.col(lat).alias("lat"), F.col(lon).alias("lon"),
                         *[c.alias(f"c{i}") for i, c in enumerate(cells)])
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz"))
                        for dx, dy, dz in itertools.product((-1, 0, 1), repeat=3)])
    probes = base.select(F.col("id").alias("a"), F.col("lat").alias("lat_a"), F.col("lon").alias("lon_a"),
                         F.explode(offsets).alias("o"), "c0", "c1", "c2").select(
        "a", "lat_a", "lon_a", (F.col("c0") + F.col("o.dx")).alias("c0"), (F.col("c1") + F.col("o.dy")).alias("c1"),
        (F.col("c2") + F.col("o.dz")).alias("c2"))
    targets = base.select(F.col("id").alias("b"), F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b"), "c0", "c1", "c2")
    pairs = probes.join(targets, ["c0", "c1", "c2"]).where(F.col("a") < F.col("b"))
    pairs = pairs.withColumn("km", haversine_distance("lat_a", "lon_a", "lat_b", "lon_b", unit="km"))
    return pairs.where(F.col("km") <= F.lit(max_km)).select("a", "b", "km")


def proximity_groups(points: DataFrame, max_km: float, links: DataFrame | None = None, layer: str | None = None) -> DataFrame:
    """``id`` and ``component`` of points (``id``, ``lat``, ``lon``) connected by hops of at most ``max_km`` km.

    With ``layer``, only points with the same value of that column are connected by distance; ``links`` (``src``, ``dst``) connects further ones. Ids may be of any type with an
    order; the smallest of a group names it.

    The groups are exact, but most distances are never computed. Points that share a small cell are close enough to be one group, and so are those of two cells that lie well
    within the distance. Only cells near the limit, whose points are not connected in another way, are compared point by point.
    """
    fine = max_km / 10
    spread = fine * 3 ** 0.5 * 1.02  # the longest way across a cell, along the ground
    cells = F.concat_ws(":", *[c.cast("string") for c in _unit_grid(F.col("lat"), F.col("lon"), fine)])
    placed = points.select("id", "lat", "lon", cells.alias("cell"), (F.col(layer) if layer else F.lit(0)).alias("layer"))
    hubs = placed.groupBy("layer", "cell").agg(F.min("id").alias("hub"))
    placed = stage_table(placed.join(hubs, ["layer", "cell"]), "proximity-points")
    hubs = placed.select("layer", "cell", "hub").distinct()
    corners = placed.groupBy("cell").agg(F.min(F.struct("lat", "lon")).alias("at")).select(F.col("cell").alias("id"), "at.lat", "at.lon")
    near = proximity_links(corners, max_km + 2 * spread)
    pairs = hubs.withColumnsRenamed({"cell": "a", "hub": "src"}).join(near, "a").join(hubs.withColumnsRenamed({"cell": "b", "hub": "dst"}), ["layer", "b"])
    pairs = stage_table(pairs.select("src", "dst", (F.col("km") <= max_km - 2 * spread).alias("sure")), "proximity-cells")

    known = placed.select(F.col("id").alias("src"), F.col("hub").alias("dst")).unionByName(pairs.where("sure").select("src", "dst"))
    groups = connected_components(points, known if links is None else known.unionByName(links.select("src", "dst")))
    groups = stage_table(groups, "proximity-groups")

    def side(end: str) -> DataFrame:
        return groups.select(F.col("id").alias(end), F.col("component").alias(f"{end}_group"))

    def members(end: str) -> DataFrame:
        return placed.select(F.col("hub").alias(end), F.col("lat").alias(f"{end}_lat"), F.col("lon").alias(f"{end}_lon"))

    apart = pairs.where("not sure").join(side("src"), "src").join(side("dst"), "dst").where("src_group != dst_group")
    touching = apart.join(members("src"), "src").join(members("dst"), "dst").where(
        haversine_distance("src_lat", "src_lon", "dst_lat", "dst_lon", unit="km") <= max_km)
    joined = link_labels(touching.select(F.col("src_group").alias("src"), F.col("dst_group").alias("dst")))
    onward = joined.select(F.col("id").alias("component"), F.col("component").alias("next"))
    return groups.join(onward, "component", "left").select("id", F.coalesce("next", "component").alias("component"))


def nearest_points(points: DataFrame, k: int, start_km: float = 25.0) -> DataFrame:
    """The ``k`` nearest other points of every point (``id``, ``lat``, ``lon``), or all if there are fewer, as ``id``, ``other`` and ``km``.

    At equal distance the smaller id comes first. The search starts close by and widens only for points that have not found enough.
    """
    found, seeking, radius = None, None, start_km
    order = Window.partitionBy("id").orderBy("km", "other")
    while seeking is None or not seeking.isEmpty():
        links = proximity_links(points, radius)
        both = links.select(F.col("a").alias("id"), F.col("b").alias("other"), "km").unionByName(links.select(F.col("b").alias("id"), F.col("a").alias("other"), "km"))
        both = both if seeking is None else both.join(seeking, "id", "left_semi")
        near = stage_table(both.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k), "nearest")
        if radius >= HALF_WAY_ROUND_KM:
            complete, seeking = near, points.select("id").limit(0)
        else:
            enough = near.where(F.col("place") == k).select("id")
            complete = near.join(enough, "id", "left_semi")
            seeking = stage_table((points if seeking is None else seeking).select("id").join(enough, "id", "left_anti"), "nearest-open")
        found = complete if found is None else found.unionByName(complete)
        radius = min(radius * 4, HALF_WAY_ROUND_KM)
    return found.select("id", "other", "km")
