"""Connected components of an edge table by alternating star contractions.

Each round points every node of a neighbourhood at its smallest member, first
seen from the larger side and then from the smaller one. Paths shorten
geometrically, so the number of rounds follows the logarithm of the longest
path rather than its length, and it runs until nothing changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from grantlake.operators.skew import split_join
from grantlake.session import ensure_checkpoint_dir

#: Share of all edges from which a node's edges are spread over several tasks.
FREQUENT = 0.01


def _saved(pairs: DataFrame) -> tuple[DataFrame, tuple]:
    """Checkpoint ``pairs`` and return it with a digest of the whole edge set."""
    seen = Observation()
    digest = F.sum(F.xxhash64("v", "m").cast("decimal(38,0)")).alias("h")
    kept = pairs.observe(seen, F.count(F.lit(1)).alias("n"), digest).checkpoint(eager=True)
    got = seen.get
    return kept, (got["n"], got["h"])


def _large_star(edges: DataFrame, often: Sequence) -> DataFrame:
    """Hang a node on the smallest neighbour of each node it hangs on; every edge has m < v.

    Nodes without a smaller neighbour keep what hangs on them. Such a node may
    hold most of the edges, so the edges of those in ``often`` are spread over tasks.
    """
    lowest = edges.groupBy(F.col("v").alias("m")).agg(F.min("m").alias("low"))
    hung = split_join(edges, lowest, "m", "left", often)
    return hung.select("v", F.coalesce("low", "m").alias("m")).distinct()


def _small_star(edges: DataFrame, often: Sequence) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them; every edge has m < v.

    The edges of the nodes in ``often`` are spread over tasks.
    """
    lowest = edges.groupBy("v").agg(F.min("m").alias("low"))
    others = split_join(edges, lowest, "v", "inner", often).filter("m > low").select(F.col("m").alias("v"), F.col("low").alias("m"))
    return others.union(lowest.select("v", F.col("low").alias("m"))).distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component): every node on an edge with the smallest node it can reach.

    ``a`` and ``b`` name the two end columns, of one orderable type. Rows with
    a null end are ignored; a node linked only to itself is its own component.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    ends = edges.select(F.col(a).alias("_a"), F.col(b).alias("_b")).filter("_a IS NOT NULL AND _b IS NOT NULL")
    alone = ends.filter("_a = _b").select(F.col("_a").alias("node")).distinct()
    pairs, before = _saved(
        ends.filter("_a <> _b").select(F.greatest("_a", "_b").alias("v"), F.least("_a", "_b").alias("m")).distinct()
    )
    while before[0]:
        often = pairs.stat.freqItems(["v", "m"], FREQUENT).first()
        pairs, after = _saved(_small_star(_large_star(pairs, often[1]), often[0]))
        if after == before:
            break
        before = after
    linked = pairs.select(F.col("v").alias("node"), F.col("m").alias("component"))
    roots = pairs.select(F.col("m").alias("node")).distinct().withColumn("component", F.col("node"))
    found = linked.union(roots)
    return found.union(alone.join(found, "node", "left_anti").withColumn("component", F.col("node")))
