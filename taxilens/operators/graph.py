"""Zone importance in the trip flow graph: PageRank over trips from pickup zone to dropoff zone.

The trips are reduced once to weighted edges, one row per (pickup id, dropoff id) pair, with
partial aggregation before the shuffle. The power iteration then runs as DataFrame joins and
aggregations over the edges and the node ranks only: each step sends every node's rank along its
out-edges in proportion to their weight and spreads the rank of nodes without out-edges evenly.
Lineage is cut with a reliable ``checkpoint()`` every few steps, so a lost executor recomputes at
most those steps and the plan never grows with the number of iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.functions import columns as C
from taxilens.session import checkpointed


def flow_edges(kept: DataFrame, zone_ids: DataFrame) -> DataFrame:
    """Edge weights between zones: kept trips with both ends in the zone dimension (self loops kept)."""
    pairs = kept.groupBy(F.col(C.PICKUP_ZONE_ID).cast("bigint").alias("src"), F.col(C.DROPOFF_ZONE_ID).cast("bigint").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("w")
    )
    ids = zone_ids.select(F.col("LocationID").cast("bigint").alias("id")).distinct()
    src_ok = pairs.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
    return src_ok.join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi").select("src", "dst", "w")


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-12, max_iter: int = 10_000, checkpoint_every: int = 5) -> DataFrame:
    """PageRank of the nodes of a weighted edge list (src, dst, w); ranks sum to 1.

    r(b) = (1 - d) / N + d * (sum over a of r(a) * w(a, b) / out(a) + dangling / N), where
    ``dangling`` is the rank held by nodes without out-edges. Iterates until the L1 change is below
    ``tol`` and raises if ``max_iter`` steps do not get there. Each step needs one scalar on the driver (the dangling mass and the change), never the
    ranks themselves.
    """
    spark = edges.sparkSession
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out"))
    trans = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p"))
    trans = checkpointed(trans)
    nodes = checkpointed(
        edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
        .join(out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out")), "node", "left")
        .select("node", F.coalesce("has_out", F.lit(False)).alias("has_out"))
    )
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "zone_id bigint, rank double")
    current = checkpointed(nodes.select("node", "has_out", F.lit(1.0 / n).alias("rank")))
    dangling = current.where(~F.col("has_out")).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    for step in range(1, max_iter + 1):
        ranks = current.select("node", "has_out", "rank")
        inflow = ranks.join(trans, ranks["node"] == trans["src"]).groupBy(F.col("dst").alias("node")).agg(
            F.sum(F.col("rank") * F.col("p")).alias("inflow")
        )
        base = (1.0 - damping) / n + damping * dangling / n
        new = (
            ranks.withColumnRenamed("rank", "old")
            .join(inflow, "node", "left")
            .select("node", "has_out", "old", (F.lit(base) + damping * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("rank"))
        )
        new = checkpointed(new) if step % checkpoint_every == 0 else new.cache()
        stats = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
            F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))), F.lit(0.0)).alias("dangling"),
        ).first()
        current.unpersist()
        current = new
        dangling = stats["dangling"]
        if stats["delta"] < tol:
            break
    else:
        raise RuntimeError(f"the ranks still change by {stats['delta']} after {max_iter} steps; raise max_iter or tol")
    return current.select(F.col("node").alias("zone_id"), "rank")
