"""Co-located stations: connected groups of stations within a link distance of each other.

Points are unit vectors in 3-D, bucketed into cubes whose diagonal equals the link angle, so all
stations in one cube are linked to each other without comparing them pairwise (many stations
stored at (0, 0) fall into one cube and cost nothing extra). Only distinct locations of different
cubes are compared, and each location is sent just to the cubes its link ball reaches. Clusters
are then the connected components of the cube graph, found by min-label propagation with joins,
with lineage cut at every round.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquaspark.functions import geo
from aquaspark.operators.common import cut_lineage
from aquaspark.operators.components import connected_components
from aquaspark.operators.spatial import harmonize_datum

LINK_M = 10.0


def _cube(c, h: float):
    return F.floor(c / F.lit(h)).cast("long")


def colocated_clusters(stations: DataFrame, link_m: float = LINK_M) -> DataFrame:
    """One row per station in a cluster of two or more: cluster_id (smallest site_id of the
    cluster), cluster_size and the number of distinct non-null organizations."""
    theta = link_m / geo.EARTH_RADIUS_M
    # Cube side so that the cube diagonal stays just below the link angle.
    h = theta / math.sqrt(3.0) * (1.0 - 1e-9)
    pts = harmonize_datum(stations).where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    x, y, z = geo.unit_vector(F.col("lon"), F.col("lat"))
    located = cut_lineage(pts.select(
        "site_id", "org_id", "lon", "lat",
        x.alias("x"), y.alias("y"), z.alias("z"),
    ).withColumns({"cx": _cube(F.col("x"), h), "cy": _cube(F.col("y"), h), "cz": _cube(F.col("z"), h)}))

    cube_key = ["cx", "cy", "cz"]
    cubes = located.groupBy(*cube_key).agg(F.min("site_id").alias("label"))

    # Distinct locations, each probing the cubes within reach of its link ball.
    locs = located.select(*cube_key, "x", "y", "z").distinct()

    def reach(c: str):
        return F.sequence(_cube(F.col(c) - F.lit(theta), h), _cube(F.col(c) + F.lit(theta), h))

    probes = (
        locs.withColumn("px", F.explode(reach("x")))
        .withColumn("py", F.explode(reach("y")))
        .withColumn("pz", F.explode(reach("z")))
        .where(F.struct("px", "py", "pz") > F.struct("cx", "cy", "cz"))
    )
    other = locs.select(
        F.col("cx").alias("px"), F.col("cy").alias("py"), F.col("cz").alias("pz"),
        F.col("x").alias("qx"), F.col("y").alias("qy"), F.col("z").alias("qz"),
    )
    p = (F.col("x"), F.col("y"), F.col("z"))
    q = (F.col("qx"), F.col("qy"), F.col("qz"))
    linked = probes.join(other, ["px", "py", "pz"]).where(geo.angle_between(p, q) <= F.lit(theta))
    edges = linked.select(
        F.struct(*cube_key).alias("a"), F.struct(F.col("px").alias("cx"), F.col("py").alias("cy"), F.col("pz").alias("cz")).alias("b")
    ).distinct()
    hung = connected_components(edges).select("node", F.col("component").alias("head"))
    cubes = cubes.select(F.struct(*cube_key).alias("node"), "label")
    joined = cut_lineage(cubes.join(hung, "node", "left").withColumn("head", F.coalesce("head", "node")))
    labels = joined.join(joined.groupBy("head").agg(F.min("label").alias("least")), "head").select(
        "node", F.col("least").alias("label"))

    members = located.select("site_id", "org_id", F.struct(*cube_key).alias("node")).join(labels, "node")
    sizes = members.groupBy("label").agg(
        F.count(F.lit(1)).alias("cluster_size"), F.count_distinct("org_id").alias("n_orgs")
    ).where(F.col("cluster_size") >= 2)
    return members.join(sizes, "label").select(
        "site_id", F.col("label").alias("cluster_id"), "cluster_size", "n_orgs"
    )
