"""Connected components of a large graph, as Spark joins.

Each round links every node to the smallest node it can see, first for its larger neighbours, then
for its smaller ones. Paths at least halve, so few rounds are needed, and no node's neighbours are
ever gathered in one place: a node with very many links is one row in an aggregate and a skewed key
in a join. The aggregate is stored first, since adaptive execution splits skewed keys only between
two sides that are read and shuffled as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.llm.rows import stored


def _relink(links: DataFrame) -> DataFrame:
    """(node, other) -> (other, smallest neighbour or node itself)."""
    least = links.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    return links.join(stored(least, "components"), "node")


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for all but the roots.

    ``links`` has the bigint columns ``node`` and ``other``; loops and repeated links do no harm.
    """
    own = links.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).where("node != other").distinct()
    own = stored(own, "components")
    state = _state(own)
    while state[0]:
        both = own.unionByName(own.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = _relink(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        joined = _relink(larger)
        smaller = joined.select(F.col("other").alias("node"), F.col("least").alias("other")).unionByName(joined.select("node", F.col("least").alias("other")))
        own = stored(smaller.where("node != other").distinct(), "components")
        before, state = state, _state(own)
        if state == before:
            break
    return own.select("node", F.col("other").alias("component"))
