"""Sharding through a fixed set of virtual slots.

Records are hashed into 8,192 virtual slots and never change their slot.  A
small map, stored in numbered versions, says which shard holds each slot.
Rebalancing adds a version that moves only as many slots as the byte counts
ask for, so most records stay where they are.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadtrace.llm.tables import stored
from quadtrace.session import scratch_folder

SLOTS = 8192
STRETCH = 16  # values of an order's first column that are numbered together
ROW_BYTES = 16  # fixed cost of a record beside its text
MAP_COLUMNS = "slot int, shard int"


def balanced_map(slot_bytes: dict[int, int], shards: int, previous: dict[int, int] | None = None) -> dict[int, int]:
    """Gives every virtual slot a shard so that the shards hold nearly equal bytes.

    With a ``previous`` map, slots stay where they are unless their shard no
    longer exists or holds more than an equal share; then its largest slots that fit
    into the excess move to the emptiest shards.
    """
    target = sum(slot_bytes.values()) / shards
    held: dict[int, list[int]] = defaultdict(list)
    homeless = []
    for slot in range(SLOTS):
        shard = (previous or {}).get(slot, shards)
        (held[shard] if shard < shards else homeless).append(slot)
    load = {shard: sum(slot_bytes.get(s, 0) for s in held[shard]) for shard in range(shards)}
    for shard, slots in held.items():
        for slot in sorted(slots, key=lambda s: (-slot_bytes.get(s, 0), s)):
            size = slot_bytes.get(slot, 0)
            if 0 < size <= load[shard] - target:
                load[shard] -= size
                slots.remove(slot)
                homeless.append(slot)
    heap = [(size, shard) for shard, size in load.items()]
    heapq.heapify(heap)
    for slot in sorted(homeless, key=lambda s: (-slot_bytes.get(s, 0), s)):
        size, shard = heapq.heappop(heap)
        held[shard].append(slot)
        heapq.heappush(heap, (size + slot_bytes.get(slot, 0), shard))
    return {slot: shard for shard, slots in held.items() for slot in slots}


def write_map(spark: SparkSession, folder: str, version: int, slot_map: dict[int, int]) -> None:
    """Stores a version of the map; an existing version is never replaced."""
    spark.createDataFrame(sorted(slot_map.items()), MAP_COLUMNS).coalesce(1).write.parquet(f"{folder}/version={version}")


def read_map(spark: SparkSession, folder: str, version: int) -> dict[int, int]:
    """A stored version of the map (8,192 rows)."""
    return {r.slot: r.shard for r in spark.read.schema(MAP_COLUMNS).parquet(f"{folder}/version={version}").collect()}


def with_slots(docs: DataFrame, id_col: str, text_col: str, order: tuple[str, ...] = ()) -> DataFrame:
    """(row, id, size, virtual) and the columns of ``order``: the input row without these beside its size and virtual slot."""
    row = F.struct(*(f"`{c}`" for c in docs.columns if c not in order))
    key = F.when(F.col(id_col).isNotNull(), F.xxhash64(F.col(id_col))).otherwise(F.xxhash64(row))
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + ROW_BYTES
    virtual = F.pmod(key, F.lit(SLOTS)).cast("int")
    return docs.select(row.alias("row"), F.col(id_col).alias("id"), size.alias("size"), virtual.alias("virtual"), *order)


def sharded(
    docs: DataFrame,
    shards: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    map_folder: str | None = None,
    version: int = 1,
    order: tuple[str, str] | None = None,
) -> DataFrame:
    """Puts every row into one of ``shards`` shards of nearly equal bytes.

    Returns (row, size, shard, slot): the input row as a struct, its size (UTF-8
    bytes of the text plus 16), its shard, and its place in the shard, counted
    from 0 without gaps.  Null and empty texts count 16 bytes.  Rows without an id are placed by their
    content; repeated rows each get a place.  The map is stored as ``version``
    in ``map_folder`` (a new shared folder if none is given), edited from the
    version before when there is one.  Nearness is limited by the largest
    virtual slot, so by the longest text.

    ``order`` names a column of whole numbers that few rows share, and one that orders
    those.  The places in every shard then follow that order, and both columns are
    left out of the row.  Without it, places follow the virtual slots.
    """
    spark = docs.sparkSession
    placed = with_slots(docs, id_col, text_col, order or ())
    slots = placed.groupBy("virtual").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()  # 8,192 rows at most
    folder = map_folder or scratch_folder(spark, "shard_map")
    previous = read_map(spark, folder, version - 1) if version > 1 else None
    write_map(spark, folder, version, balanced_map({r.virtual: r["size"] for r in slots}, shards, previous))
    slot_map = read_map(spark, folder, version)
    if order:
        return in_order(placed, slot_map, *order)
    start, rows = [], defaultdict(int)
    for r in sorted(slots, key=lambda r: r.virtual):
        shard = slot_map[r.virtual]
        start.append((r.virtual, shard, rows[shard]))
        rows[shard] += r.n
    starts = spark.createDataFrame(start, "virtual int, shard int, start long")
    within = F.row_number().over(Window.partitionBy("virtual").orderBy("id")) - 1
    placed = placed.withColumn("within", within).join(F.broadcast(starts), "virtual")
    return placed.select("row", "size", "shard", (F.col("start") + F.col("within")).alias("slot"))


def in_order(placed: DataFrame, slot_map: dict[int, int], number: str, tie: str) -> DataFrame:
    """(row, size, shard, slot) with the places of every shard in the order of two columns.

    Short stretches of the order are numbered on their own and start where the
    stretches before them end, so no task holds a whole shard.
    """
    shard_of = placed.sparkSession.createDataFrame(sorted(slot_map.items()), "virtual int, shard int")
    placed = placed.join(F.broadcast(shard_of), "virtual").withColumn("stretch", F.floor(F.col(number) / STRETCH))
    keys = ["shard", "stretch"]
    counts = stored(placed.groupBy(*keys).agg(F.count("*").alias("n")), "shard_stretches")
    starts = counts.select(*keys, (F.sum("n").over(Window.partitionBy("shard").orderBy("stretch")) - F.col("n")).alias("start"))
    within = F.row_number().over(Window.partitionBy(*keys).orderBy(number, tie)) - 1
    placed = placed.withColumn("within", within).join(starts, keys)
    return placed.select("row", "size", "shard", (F.col("start") + F.col("within")).alias("slot"))
