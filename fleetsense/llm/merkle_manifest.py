"""A Merkle tree over a data set, with the proof of every record.

The records of every source are the leaves of a tree in the order of their ids, and the tops of
those trees are the leaves of one more tree, whose top stands for the whole data set.  A node is
labelled with the interval of leaf ranks that it covers.  Nodes of one height cover intervals of
equal width, so an interval's start names its bucket there, and an ancestor is found by a join
on that bucket.  The siblings of a node are what is left of its parent's interval without
its own.

Whoever keeps the topmost digest can check a single record with the digests of its proof.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetsense.functions.ranking import global_row_number
from fleetsense.session import shared_work_root

FAN_OUT = 3
# Place of a row in its partition, the low bits of Spark's increasing ids.
PLACE_BITS = 33
NO_STEPS = "cast(array() as array<struct<before: string, after: string>>)"


def digest(*texts: Column) -> Column:
    """SHA-256 of the joined texts, as lower-case hexadecimal digits."""
    return F.sha2(F.concat(*texts), 256)


def field_text(value: Column) -> Column:
    """A value so written that joined fields can be told apart: its bytes' number, a colon, itself; ``-`` if null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def record_digest(*fields: Column) -> Column:
    """Digest of a record's fields."""
    return digest(*[field_text(f) for f in fields])


def folded_root(leaf: Column, proof: Column) -> Column:
    """The topmost digest that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda below, step: digest(step["before"], below, step["after"]))


def ranked_leaves(records: DataFrame) -> DataFrame:
    """Leaves with the number of their tree, their rank in it and its size, all from 0, in the order of source and id.

    ``records`` has ``source``, ``id``, ``leaf`` and ``record``.  Ranks come from the place of the rows in
    sorted, stored partitions, so a source that holds most of the rows spreads over many tasks.
    """
    order = ["source", "id", "leaf"]
    n = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stored = records.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint()
    placed = stored.withColumn("_at", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_at", PLACE_BITS))
    runs = placed.groupBy("_part", "source").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("source").orderBy("_part")
    runs = runs.withColumn("_before", F.sum("_n").over(earlier) - F.col("_n"))
    trees = global_row_number(runs.groupBy("source").agg(F.sum("_n").alias("size")), [F.col("source").asc_nulls_first()], "tree")
    same_source = F.col("r.source").eqNullSafe(F.col("t.source"))
    runs = runs.alias("r").join(trees.alias("t"), same_source).select(
        F.col("r.source").alias("_source"), F.col("_part").alias("_run"), "_first", "_before", "size",
        (F.col("tree") - 1).cast("bigint").alias("tree"))
    here = (F.col("_part") == F.col("_run")) & F.col("source").eqNullSafe(F.col("_source"))
    return placed.join(runs, here).select(
        "tree", (F.col("_before") + F.col("_at") - F.col("_first")).alias("rank"), "size", "leaf", "record")


def tree_heights(leaves: DataFrame, fan_out: int) -> list[DataFrame]:
    """All nodes above the leaves, one table for each height from 1: ``tree, size, low, high, digest, children``.

    A node covers the ranks from ``low`` up to ``high``, which is not included.  The node that covers its
    whole tree is the last one above its leaves.
    """
    nodes = leaves.select("tree", "size", F.col("rank").alias("low"), (F.col("rank") + 1).alias("high"), F.col("leaf").alias("digest"))
    largest = leaves.agg(F.max("size")).first()[0] or 0
    heights, width = [], 1
    while width < largest:
        width *= fan_out
        below = nodes.where("high - low < size")
        nodes = (below.groupBy("tree", "size", F.floor(F.col("low") / width).alias("_bucket"))
                 .agg(F.sort_array(F.collect_list(F.struct("low", "high", "digest"))).alias("children"))
                 .select("tree", "size", F.col("children")[0]["low"].alias("low"),
                         F.element_at("children", -1)["high"].alias("high"),
                         digest(F.array_join(F.transform("children", lambda c: c["digest"]), "")).alias("digest"), "children")
                 .checkpoint())
        heights.append(nodes)
    return heights


def tree_tops(leaves: DataFrame, heights: list[DataFrame]) -> DataFrame:
    """``tree``, ``height`` and ``top``, the digest that stands for the whole tree."""
    tops = leaves.where("size = 1").select("tree", F.lit(0).alias("height"), F.col("leaf").alias("top"))
    for height, nodes in enumerate(heights, 1):
        tops = tops.union(nodes.where("low = 0 and high = size").select("tree", F.lit(height), "digest"))
    return tops


def attach_proofs(leaves: DataFrame, heights: list[DataFrame], tops: DataFrame, fan_out: int) -> DataFrame:
    """``leaves`` with ``proof`` and the columns of ``tops``, which has ``tree``, ``height`` and the ``proof`` of each top.

    From the highest nodes down, each node finds its parent by bucket and containment.  Its proof is the
    siblings that the parent's interval holds before and after its own, then the parent's proof.
    """
    named = [c for c in tops.columns if c not in ("tree", "height", "proof")]
    kept = F.struct(*named) if named else F.lit(None)
    bottom = leaves.select("*", F.col("rank").alias("low"), (F.col("rank") + 1).alias("high"), F.col("leaf").alias("digest"))
    levels = [bottom, *heights]
    found = None
    for height in range(len(levels) - 1, -1, -1):
        # A tree's top has no parent; the interval of the whole tree stands in for one, without siblings.
        parents = tops.where(F.col("height") == height).select(
            "tree", F.lit(0).cast("bigint").alias("from"), F.lit(None).cast("bigint").alias("to"),
            F.lit(None).cast("array<struct<low: bigint, high: bigint, digest: string>>").alias("family"), "proof", kept.alias("named"))
        if found is not None:
            parents = parents.union(found.select("tree", F.col("low"), F.col("high"), "children", "proof", "named"))
        parents = parents.withColumns({"_tree": F.col("tree"), "_bucket": F.floor(F.col("from") / fan_out ** (height + 1))}).drop("tree")
        nodes = levels[height]
        inside = ((F.col("tree") == F.col("_tree")) & (F.floor(F.col("low") / fan_out ** (height + 1)) == F.col("_bucket"))
                  & (F.col("low") >= F.col("from")) & (F.col("to").isNull() | (F.col("high") <= F.col("to"))))
        before = F.filter("family", lambda c: c["high"] <= F.col("low"))
        after = F.filter("family", lambda c: c["low"] >= F.col("high"))
        step = F.struct(*[F.array_join(F.transform(side, lambda c: c["digest"]), "").alias(name)
                          for side, name in ((before, "before"), (after, "after"))])
        proof = F.when(F.col("family").isNull(), F.col("proof")).otherwise(F.concat(F.array(step), F.col("proof")))
        found = nodes.join(parents, inside).select(*nodes.columns, proof.alias("proof"), "named")
    return found.select(*leaves.columns, "proof", *[F.col(f"named.{c}").alias(c) for c in named])


def merkle_manifest(records: DataFrame, leaf: Column, source: str = "source", key: str = "doc_id",
                    fan_out: int = FAN_OUT) -> DataFrame:
    """``records`` with their ``leaf``, ``subroot``, ``root`` and ``proof``.

    ``leaf`` is the digest of a record (see :func:`record_digest`).  ``subroot`` stands for all records of the
    same source, ``root`` for the whole data set.  ``proof`` has, from the leaf up, the joined digests
    of the siblings before and after, so that :func:`folded_root` leads from the leaf to the root.

    A null source is a source of its own and comes first, as does a null key within its source.  Rows
    with equal keys are leaves of their own, ordered by their digest.  An empty table has no rows
    and no root.  Columns of ``records`` that are named like a result give way to it.
    """
    shared_work_root(records.sparkSession)
    named = ("leaf", "subroot", "root", "proof")
    leaves = ranked_leaves(records.select(F.col(source).alias("source"), F.col(key).alias("id"), leaf.alias("leaf"),
                                          F.struct(*[c for c in records.columns if c not in named]).alias("record"))).checkpoint()
    heights = tree_heights(leaves, fan_out)
    subroots = tree_tops(leaves, heights).withColumnRenamed("top", "subroot").checkpoint()
    upper = subroots.select(F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("rank"), F.lit(subroots.count()).cast("bigint").alias("size"),
                            F.col("subroot").alias("leaf"), "height", "subroot")
    upper_heights = tree_heights(upper, fan_out)
    root = tree_tops(upper, upper_heights).select("tree", F.col("height"), F.col("top").alias("root"), F.expr(NO_STEPS).alias("proof"))
    tops = attach_proofs(upper.withColumnRenamed("height", "below"), upper_heights, root, fan_out).select(
        F.col("rank").alias("tree"), F.col("below").alias("height"), "subroot", "root", "proof")
    return attach_proofs(leaves, heights, tops.checkpoint(), fan_out).select("record.*", *named)
