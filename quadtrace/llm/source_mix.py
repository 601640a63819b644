"""Interleaves the sources of a corpus at target weights by Pfair scheduling.

Each source is cut into blocks of equal bytes, and one block runs at a time.
In an ideal mix all sources run at once, each at its exact weight, and when one
runs out the others share its part in proportion to their weights.  A block may
run from the time at which the ideal mix starts it (its release) and must have
run when the ideal mix has finished it (its deadline).  Taking the released
block with the earliest deadline at each time keeps every source within one
block of its exact share from the first block to the last.

The times are computed in whole numbers over the whole run, so nothing is
rounded that could add up.  The schedule needs one step per block, not per row;
it is computed before the corpus is joined with it and written in parts, so
its length does not matter for memory.  No row is dropped or repeated.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from fractions import Fraction
from itertools import islice
from math import lcm, sqrt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quadtrace.llm.tables import stored
from quadtrace.session import scratch_folder

BLOCK_BYTES = 64 << 10
CYCLE_BLOCKS = 200
CHUNKS = 4096  # parts of a source that are numbered on their own

RUN_BLOCKS = 1024  # blocks of a source whose positions are stored in one row
PART_RUNS = 2000  # rows of the schedule that are written at once
SCHEDULE = pa.schema([("source_key", pa.string()), ("run", pa.int64()), ("positions", pa.list_(pa.int64()))])


def exact_weights(sizes: dict[str, int], weights: dict[str, float] | None, cycle_blocks: int) -> dict[str, int]:
    """Whole numbers in the exact proportion of the sources' weights."""
    if weights is None:
        weights = {source: sqrt(size) for source, size in sizes.items()}
    named = {source: Fraction(weights[source]) for source in sizes if weights.get(source, 0) > 0}
    least = sum(named.values()) / cycle_blocks or Fraction(1)
    shares = {source: named.get(source, least) for source in sizes}
    unit = lcm(*(share.denominator for share in shares.values()))
    return {source: int(share * unit) for source, share in shares.items()}


def schedule(blocks: dict[str, int], weights: dict[str, int]) -> Iterator[tuple[str, int, list[int]]]:
    """The positions of every source's blocks in the mix, as (source, run, positions of the run's blocks)."""
    ends = sorted(blocks, key=lambda s: (Fraction(blocks[s], weights[s]), s))  # in the order in which the ideal mix runs out of them
    finished, active = [0], [sum(weights.values())]  # blocks of the sources that ran out, weight of the others
    for source in ends:
        finished.append(finished[-1] + blocks[source])
        active.append(active[-1] - weights[source])
    phase = dict.fromkeys(blocks, 0)

    def ideal_time(source: str, block: int) -> tuple[int, int]:
        """When the ideal mix has run ``block`` blocks of a source, rounded down and up."""
        at, weight = phase[source], weights[source]
        while blocks[ends[at]] * weight < block * weights[ends[at]]:
            at += 1
        phase[source] = at
        whole, rest = divmod(active[at] * block, weight)
        return finished[at] + whole, finished[at] + whole + (rest > 0)

    done, runs = dict.fromkeys(blocks, 0), {source: [] for source in blocks}
    waiting = [(0, ideal_time(source, 1), source) for source in blocks]
    heapq.heapify(waiting)
    ready: list[tuple[int, str, int]] = []
    for time in range(sum(blocks.values())):
        while waiting and waiting[0][0] <= time:
            _, end, source = heapq.heappop(waiting)
            heapq.heappush(ready, (end[1], source, end[0]))
        _, source, release = heapq.heappop(ready)
        runs[source].append(time)
        done[source] += 1
        if done[source] < blocks[source]:
            heapq.heappush(waiting, (release, ideal_time(source, done[source] + 1), source))
        if done[source] == blocks[source] or len(runs[source]) == RUN_BLOCKS:
            yield source, (done[source] - 1) // RUN_BLOCKS, runs[source]
            runs[source] = []


def stored_schedule(spark: SparkSession, runs: Iterator[tuple[str, int, list[int]]]) -> DataFrame:
    """Writes the schedule part by part and reads it back."""
    path = scratch_folder(spark, "mix_schedule")
    part = list(islice(runs, PART_RUNS))
    while True:
        rows = spark.createDataFrame(pa.Table.from_pylist([dict(zip(SCHEDULE.names, run)) for run in part], SCHEDULE))
        rows.write.mode("append").parquet(path)
        part = list(islice(runs, PART_RUNS))
        if not part:
            return spark.read.schema(rows.schema).parquet(path)


def mixed(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    keep: list[str] | None = None,
    block_bytes: int = BLOCK_BYTES,
    cycle_blocks: int = CYCLE_BLOCKS,
) -> DataFrame:
    """Gives every row its place in the mix of its sources.

    ``weights`` maps sources to their target weights; a source that is not named
    gets one block for every ``cycle_blocks`` blocks of the named ones.  Without weights, each
    source weighs the square root of its bytes, which lifts small sources.

    Returns (row, block, position, place): the input row as a struct (only its
    ``keep`` columns, if given), its block within its source, the block's position in the mix, and a number that
    orders rows within a block.  Rows of a source are taken in an order given
    by a hash of the id.  A null source is a source of its own, null and empty texts weigh
    one byte, rows without an id are placed by their content, and repeated rows each keep a place.
    """
    place = F.when(F.col(id_col).isNotNull(), F.xxhash64(F.lit(1), F.col(id_col))).otherwise(F.xxhash64(F.struct("*")))
    rows = docs.select(
        F.struct(*(keep or ["*"])).alias("row"),
        F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("source_key"),
        (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("long").alias("bytes"),
        place.alias("place"),
    ).withColumn("chunk", F.shiftrightunsigned("place", 52).cast("int"))
    keys = ["source_key", "chunk"]
    chunks = stored(rows.groupBy(*keys).agg(F.sum("bytes").alias("chunk_bytes")), "source_chunks")
    before = F.sum("chunk_bytes").over(Window.partitionBy("source_key").orderBy("chunk")) - F.col("chunk_bytes")
    sizes = chunks.groupBy(F.col("source_key").alias("source")).agg(F.sum("chunk_bytes").alias("bytes"))
    if weights is not None:
        weights = {f"={source}": w for source, w in weights.items()}
    size = {r.source: r.bytes for r in sizes.collect()}  # one row per source
    blocks = {source: -(-n // block_bytes) for source, n in size.items()}
    steps = stored_schedule(docs.sparkSession, schedule(blocks, exact_weights(size, weights, cycle_blocks)))

    earlier = F.sum("bytes").over(Window.partitionBy(*keys).orderBy("place").rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("earlier", F.coalesce(earlier, F.lit(0)))
    rows = rows.join(chunks.select(*keys, before.alias("before")), keys)
    rows = rows.withColumn("block", F.expr(f"(before + earlier) div {block_bytes}"))
    rows = rows.withColumn("run", F.expr(f"block div {RUN_BLOCKS}")).join(steps, ["source_key", "run"])
    return rows.select("row", "block", F.expr(f"positions[int(block % {RUN_BLOCKS})]").alias("position"), "place")


def in_mixed_order(docs: DataFrame, weights: dict[str, float] | None = None, **columns: str) -> DataFrame:
    """The same rows and columns, sorted by their place in the mix.

    Written as files, the order is that of the files and of the rows in them.
    """
    return mixed(docs, weights, **columns).orderBy("position", "place").select("row.*")
