"""Shards of equal size through a fixed set of virtual slots.

Records hash into thousands of slots that never change.  A small versioned table says which
shard holds each slot; it is made from the bytes of every slot and edited when shards are added
or have grown apart, so that a rebalancing moves only the slots it must.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetsense.session import fresh_work_dir, shared_work_root

SLOTS = 4096


def assign_slots(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """A new map: the largest slots first, each to the shard with the fewest bytes so far."""
    load = [(0, shard) for shard in range(shards)]
    owner = {}
    for slot in sorted(sizes, key=lambda s: (-sizes[s], s)):
        total, shard = heapq.heappop(load)
        owner[slot] = shard
        heapq.heappush(load, (total + sizes[slot], shard))
    return owner


def rebalance_slots(owner: dict[int, int], sizes: dict[int, int], shards: int, tolerance: float = 0.01) -> dict[int, int]:
    """An edited map for new sizes or more shards; slots move only from fuller to emptier shards.

    Slots of shards that no longer exist move first.  Then the fullest shard gives the emptiest
    one the largest slot that leaves both closer, until they are within ``tolerance`` of the mean
    or no slot helps.
    """
    owner = {slot: owner.get(slot, -1) for slot in range(max([*owner, *sizes], default=-1) + 1)}
    load = [0] * shards
    held: list[set[int]] = [set() for _ in range(shards)]
    homeless = []
    for slot, shard in owner.items():
        if 0 <= shard < shards:
            load[shard] += sizes.get(slot, 0)
            held[shard].add(slot)
        else:
            homeless.append(slot)
    for slot in sorted(homeless, key=lambda s: (-sizes.get(s, 0), s)):
        to = min(range(shards), key=load.__getitem__)
        owner[slot] = to
        held[to].add(slot)
        load[to] += sizes.get(slot, 0)
    while True:
        full, empty = max(range(shards), key=load.__getitem__), min(range(shards), key=load.__getitem__)
        gap = load[full] - load[empty]
        if gap <= tolerance * sum(load) / shards:
            return owner
        slot = max((s for s in held[full] if 0 < sizes.get(s, 0) < gap), key=lambda s: (min(sizes[s], gap - sizes[s]), -s),
                   default=None)
        if slot is None:
            return owner
        owner[slot] = empty
        held[full].remove(slot)
        held[empty].add(slot)
        load[full] -= sizes[slot]
        load[empty] += sizes[slot]


def write_slot_map(spark: SparkSession, path: str, version: int, owner: dict[int, int]) -> None:
    """Add one version of the map to the table at ``path``."""
    rows = spark.createDataFrame(sorted(owner.items()), "virtual_slot int, shard int")
    rows.coalesce(1).write.mode("errorifexists").parquet(f"{path}/version={version}")


def read_slot_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{path}/version={version}")


def shard_documents(documents: DataFrame, shards: int = 16, slots: int = SLOTS, map_path: str | None = None,
                    version: int = 1) -> DataFrame:
    """Every document's shard, 0 to ``shards - 1``, with near equal bytes in each.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text, none for null, plus 1),
    ``text_crc32``, ``law`` (``bytes``), ``shard``, ``slot`` (place within the shard, gapless from
    0), ``grown_shard`` (null: here the bytes decide, not the key) and ``virtual_slot``.  The map is
    stored at ``map_path``; a version above 1 edits the one before it.  One row per input row; null
    ids are spread by their text; other columns are ignored.
    """
    spark = documents.sparkSession
    shared_work_root(spark)
    text = F.coalesce(F.col("text"), F.lit(""))
    digests = (documents.select("doc_id", (F.octet_length(text).cast("bigint") + 1).alias("size"),
                                F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
               .withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slots)).cast("int"))
               .checkpoint())
    # One row per slot: bounded by the number of slots, whatever the number of documents.
    measured = digests.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()
    sizes = dict.fromkeys(range(slots), 0) | {r["virtual_slot"]: r["bytes"] for r in measured}
    map_path = map_path or fresh_work_dir(spark, "slot-map")
    if version == 1:
        owner = assign_slots(sizes, shards)
    else:
        before = {r["virtual_slot"]: r["shard"] for r in read_slot_map(spark, map_path, version - 1).collect()}
        owner = rebalance_slots(before, sizes, shards)
    write_slot_map(spark, map_path, version, owner)
    counts = spark.createDataFrame([(r["virtual_slot"], r["rows"]) for r in measured], "virtual_slot int, n bigint")
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    places = (read_slot_map(spark, map_path, version).join(counts, "virtual_slot")
              .withColumn("first", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n"))
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    return (digests.withColumn("_place", within).join(F.broadcast(places), "virtual_slot")
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("first") + F.col("_place") - 1).cast("bigint").alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"))
