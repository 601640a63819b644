"""Approximate nearest neighbours with a graph built by NN-descent.

The graph starts from vectors that lie close together on random projections
and is then improved in rounds: neighbours of a common neighbour are likely
neighbours themselves, so each node compares its neighbours with each other
and offers every one its best matches.  Queries walk the graph greedily from
their own neighbours towards closer and closer nodes.

Equal vectors form one node, so large groups of copies do not fill each other's
neighbour lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadtrace.llm.tables import stored

DEGREE = 20  # neighbours kept per node
BLOCK = 400  # vectors compared with each other along a projection
PROJECTIONS = 4
ROUNDS = 4
OFFERS = 6  # matches a node offers each neighbour in a round
POOL = 224  # closest nodes a search keeps and visits
STEPS = 12  # of a search, at most


def vectors_of(column: pa.Array) -> np.ndarray:
    """A list column of equal lengths as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def unit(x: np.ndarray) -> np.ndarray:
    x = x.astype(np.float64)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def cosine_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(query, node, query vector, node vector) to (query, node, score)."""
    for batch in batches:
        if batch.num_rows:
            score = (unit(vectors_of(batch.column(2))) * unit(vectors_of(batch.column(3)))).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(score)], names=["query", "node", "score"])


def best(edges: DataFrame, n: int) -> DataFrame:
    """The ``n`` closest distinct nodes of each ``id``, from rows (id, node, score)."""
    order = Window.partitionBy("id").orderBy(F.desc("score"), "node")
    return edges.dropDuplicates(["id", "node"]).withColumn("place", F.row_number().over(order)).where(F.col("place") <= n).drop("place")


def first_neighbours(nodes: DataFrame, dimension: int, seed: int) -> DataFrame:
    """Compares vectors that follow each other when sorted by random projections."""
    planes = np.random.default_rng(seed).standard_normal((dimension, 13))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                side = unit(vectors_of(batch.column(1))) @ planes
                cell = (side[:, :-1] > 0) @ (1 << np.arange(12))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int64)), pa.array(side[:, -1])], names=["id", "vector", "cell", "along"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK):
                part = batch.slice(first, BLOCK)
                ids, x = part.column(0).to_numpy(), unit(vectors_of(part.column(1)))
                score = x @ x.T
                np.fill_diagonal(score, -2)
                k = min(DEGREE, len(ids) - 1)
                if k > 0:
                    near = np.argpartition(-score, k - 1, axis=1)[:, :k]
                    yield edge_batch(np.repeat(ids, k), ids[near].ravel(), np.take_along_axis(score, near, 1).ravel())

    placed = nodes.select("id", "vector").mapInArrow(project, "id long, vector array<float>, cell long, along double")
    # Few vectors spread over many partitions would not meet; together they make one block.
    few = nodes.limit(BLOCK + 1).count() <= BLOCK
    placed = placed.coalesce(1) if few else placed.repartitionByRange("cell", "along")
    placed = placed.sortWithinPartitions("cell", "along").select("id", "vector")
    return placed.mapInArrow(compare, "id long, node long, score double")


def edge_batch(ids: np.ndarray, nodes: np.ndarray, score: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(nodes), pa.array(score)], names=["id", "node", "score"])


def offer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares the neighbours of each node with each other; each gets its best matches."""
    for batch in batches:
        ids, nodes, score = [], [], []
        for near in batch.column(0):
            members = near.values
            own, worst = members.field("node").to_numpy(), members.field("worst").to_numpy()
            x = unit(vectors_of(members.field("vector")))
            match = x @ x.T
            np.fill_diagonal(match, -2)
            k = min(OFFERS, len(own) - 1)
            if k > 0:
                top = np.argpartition(-match, k - 1, axis=1)[:, :k]
                value = np.take_along_axis(match, top, 1)
                better = value > worst[:, None]
                ids.append(np.repeat(own, k)[better.ravel()])
                nodes.append(own[top][better])
                score.append(value[better])
        if ids:
            yield edge_batch(np.concatenate(ids), np.concatenate(nodes), np.concatenate(score))


def neighbour_graph(nodes: DataFrame, dimension: int) -> DataFrame:
    """The graph over ``nodes`` (id, vector) as rows (id, node, score), up to 20 per id."""
    start = first_neighbours(nodes, dimension, 0)
    for seed in range(1, PROJECTIONS):
        start = start.union(first_neighbours(nodes, dimension, seed))
    graph = stored(best(start, DEGREE), "neighbour_graph")
    for _ in range(ROUNDS):
        worst = graph.groupBy("id").agg(F.when(F.count("*") >= DEGREE, F.min("score")).otherwise(-2.0).alias("worst"))
        known = nodes.join(worst, "id").select(F.struct(F.col("id").alias("node"), "vector", "worst").alias("member"), F.col("id").alias("node"))
        back = graph.select(F.col("node").alias("id"), F.col("id").alias("node"), "score")
        around = graph.union(best(back, DEGREE // 2)).select("id", "node").distinct()
        members = around.join(known, "node").groupBy("id").agg(F.collect_list("member").alias("members"))
        offers = members.select("members").mapInArrow(offer_batches, "id long, node long, score double")
        graph = stored(best(graph.union(offers), DEGREE), "neighbour_graph")
    return graph


def searched(queries: DataFrame, nodes: DataFrame, graph: DataFrame) -> DataFrame:
    """Greedy search for ``queries`` (query: a node id): rows (query, node, score) of the closest nodes found."""
    links = graph.select("id", "node").union(graph.select("node", "id"))
    links = stored(links.distinct().groupBy("id").agg(F.slice(F.sort_array(F.collect_list(F.struct(F.xxhash64("id", "node"), "node"))).getField("node"), 1, 3 * DEGREE).alias("next")), "graph_links")
    own = queries.join(nodes.withColumnRenamed("id", "query"), "query").select("query", F.col("vector").alias("query_vector"))
    own = stored(own, "query_vectors")
    found = queries.join(graph.withColumnRenamed("id", "query"), "query").select("query", "node", "score", F.lit(False).alias("visited"))
    found = stored(found, "search")
    for _ in range(STEPS):
        front = found.where(~F.col("visited"))
        if front.isEmpty():
            break
        ahead = front.select("query", F.col("node").alias("id")).join(links, "id").select("query", F.explode("next").alias("node")).distinct()
        ahead = ahead.where("query != node").join(found.select("query", "node"), ["query", "node"], "left_anti")
        ahead = ahead.join(own, "query").join(nodes.select(F.col("id").alias("node"), "vector"), "node")
        scored = ahead.select("query", "node", "query_vector", "vector").mapInArrow(cosine_batches, "query long, node long, score double")
        both = found.withColumn("visited", F.lit(True)).union(scored.withColumn("visited", F.lit(False)))
        order = Window.partitionBy("query").orderBy(F.desc("score"), "node")
        found = stored(both.withColumn("place", F.row_number().over(order)).where(F.col("place") <= POOL).drop("place"), "search")
    return found.select("query", "node", "score")


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null, no non-finite and not only zero components."""
    number = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & number & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows of each query row, by cosine, as found by the graph search.

    Returns (query_id, rank, id, score), nearest first, ties to the smaller id.
    Rows whose vector is null, zero or holds a null or non-finite component take no part, nor do
    rows without an id or with another dimension than most.  A repeated id counts once.
    """
    rows = vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull())
    rows = rows.select(F.col(id_col).cast("long").alias("row"), F.col(vector_col).cast("array<float>").alias("vector"), is_query.alias("is_query")).dropDuplicates(["row"])
    sizes = rows.groupBy(F.size("vector").alias("dimension")).count().orderBy(F.desc("count"), "dimension").first()
    dimension = sizes.dimension if sizes else 1
    rows = rows.where(F.size("vector") == dimension)
    nodes = stored(rows.groupBy("vector").agg(F.min("row").alias("id")), "distinct_vectors")
    rows = stored(rows.join(nodes, "vector").select("row", "id", "is_query"), "vector_classes")

    queries = rows.where("is_query").select(F.col("id").alias("query")).distinct()
    found = searched(queries, nodes, neighbour_graph(nodes, dimension))
    same = queries.join(nodes.withColumnRenamed("id", "query"), "query").select("query", F.col("query").alias("node"), "vector", F.col("vector").alias("other"))
    found = found.union(same.mapInArrow(cosine_batches, "query long, node long, score double"))

    # Only the k + 1 smallest ids of equal vectors can be among the k nearest of any row.
    copies = rows.withColumn("place", F.row_number().over(Window.partitionBy("id").orderBy("row"))).where(F.col("place") <= k + 1)
    near = found.join(copies.select(F.col("id").alias("node"), F.col("row").alias("found")), "node")
    near = near.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "found"))).where(F.col("place") <= k + 1)
    near = rows.where("is_query").select("row", F.col("id").alias("query")).join(near.drop("place"), "query").where("row != found")
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "found"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select(F.col("row").alias("query_id"), "rank", F.col("found").alias(id_col), "score")
