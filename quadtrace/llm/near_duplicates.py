"""Near-duplicate documents by HyperMinHash sketches of their word shingles.

Every distinct shingle set gets a sketch of 128 registers.  A register covers
one part of the hash space and stores its smallest shingle hash in compressed
form: the number of leading zeros (6 bits) and the next 10 bits.  Groups of
four registers form 32 band keys.  Two sets at the similarity limit of 0.75
share a band with probability above 0.99999; pairs that do are filtered with a
collision-corrected similarity estimate and then confirmed on their full sets.

No bucket is ever expanded into all its pairs.  Each member is first compared
with the bucket's hub, the member that shares most buckets with others, which
tends to be the original of edited copies.  So a bucket of copies costs as many
comparisons as it has members.  Members that are still in
different components afterwards are compared with each other, unless the hub
rules that out: let x share s shingles with the hub without being linked to
it.  A text y linked to x shares at least 3/7 (|x| + |y|) shingles with x, and
all but s of them are missing from the hub.  So edited copies of one text only
meet where they share enough edits; as in a prefix filter, x looks for partners
at its rarest ones, and a partner must leave room for the other edits they share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadtrace.llm.components import connected_components
from quadtrace.llm.tables import stored
from quadtrace.llm.words import mix, shingle_sets

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
REGISTERS = 128
BAND_REGISTERS = 4
MANTISSA_BITS = 10
EMPTY = 0xFFFF
BANDS = REGISTERS // BAND_REGISTERS
BAND_SALT = mix(np.arange(1, BANDS + 1, dtype=np.uint64))
# Lowest bits of two registers differ with probability (1 - similarity) / 2.
# This many differing bits are six standard deviations above a pair at the limit.
MAX_DIFFERING_BITS = 39
# Hubs are also compared with less similar sets, down to about this similarity.
HUB_SIMILARITY = 0.3
HUB_DIFFERING_BITS = 48
SKETCH_BITS = ["n_shingles", "bits_a", "bits_b"]

SKETCH = "id {id}, n_shingles long, set_a long, set_b long, registers binary, bits_a long, bits_b long, bands array<long>"


def registers_of(hashes: np.ndarray) -> np.ndarray:
    """The compressed smallest hash per register of a sorted set of hashes."""
    out = np.full(REGISTERS, EMPTY, np.uint16)
    part = (hashes >> np.uint64(57)).astype(np.int64)
    first = np.flatnonzero(np.diff(part, prepend=-1))
    fraction, exponent = np.frexp((hashes[first] << np.uint64(7)).astype(np.float64))
    zeros = np.minimum(64 - exponent, 62)
    mantissa = np.minimum((fraction * 2 - 1) * 2**MANTISSA_BITS, 2**MANTISSA_BITS - 1)
    out[part[first]] = (zeros << MANTISSA_BITS) + np.maximum(mantissa, 0).astype(np.int64)
    return out


def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text) rows to sketches; runs inside tasks."""
    for batch in batches:
        n, sums, registers = [], [], []
        for hashes in shingle_sets(batch.column(1), SHINGLE_WORDS):
            n.append(len(hashes))
            sums.append((hashes.sum(dtype=np.uint64), mix(hashes ^ np.uint64(0x5DEECE66D)).sum(dtype=np.uint64)))
            registers.append(registers_of(hashes))
        if not n:
            continue
        table = np.array(registers, np.uint16)
        bits = np.packbits((table != EMPTY) & (table & 1 == 1), axis=1).view(np.int64)
        packed = table.view(np.uint64)  # four registers fill one word
        keys = mix(packed ^ BAND_SALT).view(np.int64)
        filled = packed != np.uint64(2**64 - 1)
        ends = np.concatenate([[0], np.cumsum(filled.sum(axis=1))]).astype(np.int32)
        set_keys = np.array(sums, np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(n, pa.int64()),
                pa.array(set_keys[:, 0]),
                pa.array(set_keys[:, 1]),
                pa.array([row.tobytes() for row in table], pa.binary()),
                pa.array(bits[:, 0]),
                pa.array(bits[:, 1]),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[filled])),
            ],
            names=["id", "n_shingles", "set_a", "set_b", "registers", "bits_a", "bits_b", "bands"],
        )


def estimated_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Jaccard estimates of sketch pairs, less the matches expected by chance.

    Also returns how many registers each estimate rests on.
    """
    used = (a != EMPTY) | (b != EMPTY)
    n = np.maximum(used.sum(axis=1), 1)
    same = ((a == b) & used).sum(axis=1) / n
    level = 2.0 ** -np.arange(64)
    share = []  # chance that a register's smallest hash has so many leading zeros
    for size in (n_a, n_b):
        load = np.maximum(size, 1)[:, None] / REGISTERS
        share.append(np.exp(-load * level / 2) - np.exp(-load * level))
    chance = (share[0] * share[1]).sum(axis=1) / 2**MANTISSA_BITS
    return (same - chance) / (1 - chance), n


def compared(pairs: DataFrame, texts: DataFrame, least: float = SIMILARITY_PERCENT / 100) -> DataFrame:
    """Compares the full shingle sets of the pairs (a, b) that may be linked or whose estimate reaches ``least``.

    Returns those pairs with ``linked``, how many shingles they share and those of a that b lacks.
    """
    limit = SIMILARITY_PERCENT / 100

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b = (np.array([np.frombuffer(x, np.uint16) for x in batch.column(f"registers_{s}").to_pylist()]) for s in "ab")
            n_a, n_b = (batch.column(f"n_{s}").to_numpy() for s in "ab")
            estimate, n = estimated_similarity(a, b, n_a, n_b)
            may_link = limit - 6 * np.sqrt(limit * (1 - limit) / n)
            likely = (estimate >= np.minimum(least, may_link)) & (np.minimum(n_a, n_b) >= least * np.maximum(n_a, n_b))
            batch = batch.filter(pa.array(likely))
            linked, shared, outside = [], [], []
            for x, y in zip(*(shingle_sets(batch.column(f"text_{s}"), SHINGLE_WORDS) for s in "ab")):
                only_a = np.setdiff1d(x, y, assume_unique=True)
                both = len(x) - len(only_a)
                linked.append(100 * both >= SIMILARITY_PERCENT * (len(x) + len(y) - both))
                shared.append(both)
                outside.append(only_a.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(linked, pa.bool_()), pa.array(shared, pa.int64()), pa.array(outside, pa.list_(pa.int64()))],
                names=["a", "b", "linked", "shared", "outside"],
            )

    sides = {s: texts.select(F.col("id").alias(s), *[F.col(c).alias(f"{c}_{s}") for c in ("text", "registers", "n")]) for s in "ab"}
    both = pairs.join(sides["a"], "a").join(sides["b"], "b")
    kind = dict(texts.dtypes)["id"]
    return both.mapInArrow(compare, f"a {kind}, b {kind}, linked boolean, shared long, outside array<long>")


def may_be_similar(a: str, b: str) -> Column:
    """Rules out pairs whose set sizes or register bits lie too far apart.

    Sets at the limit differ in at most a seventh of their summed sizes, and one
    differing shingle changes at most one register.
    """
    return F.expr(
        f"""100 * least({a}n_shingles, {b}n_shingles) >= {SIMILARITY_PERCENT} * greatest({a}n_shingles, {b}n_shingles)
        and bit_count({a}bits_a ^ {b}bits_a) + bit_count({a}bits_b ^ {b}bits_b) <= least({MAX_DIFFERING_BITS}, ({a}n_shingles + {b}n_shingles) div 7)"""
    )


def unlinked_pairs(members: DataFrame, near_hub: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs (a, b), a > b, that share a bucket, lie in different components and may still be similar."""
    label = groups.withColumnRenamed("node", "id")
    labelled = members.join(label, "id", "left").withColumn("component", F.coalesce("component", "id"))
    of_hub = F.max(F.when(F.col("id") == F.col("hub.id"), F.col("component"))).alias("main")
    mixed = labelled.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"), of_hub)
    labelled = labelled.withColumn("hub", F.col("hub.id")).join(mixed.where("low != high").select("band", "main"), "band")
    shared = near_hub.select(F.col("a").alias("id"), F.col("b").alias("hub"), "shared")
    needed = F.expr("greatest(1, (6 * n_shingles - 7 * shared) div 14)").alias("needed")  # edits that x shares with a partner
    labelled = stored(labelled.join(shared, ["id", "hub"], "left").select("*", needed), "mixed_bands")

    # x is never linked to the hub, y may be.
    different = "x.component != x.main and x.component != y.component and (y.component = y.main or x.id < y.id)"
    share_an_edit = "x.shared is not null and (y.shared is not null or y.id = y.hub) and 3 * (x.n_shingles + y.n_shingles) - 7 * x.shared > 7 * (x.needed - 1)"
    apart = labelled.alias("x").join(labelled.alias("y"), "band").where(different).where(f"not ({share_an_edit})").where(may_be_similar("x.", "y."))

    near = labelled.where("shared is not null").drop("band").dropDuplicates(["id", "hub"])
    outside = near_hub.select(F.col("a").alias("id"), F.col("b").alias("hub"), F.explode("outside").alias("shingle"))
    edits = near.join(outside, ["id", "hub"])
    met = edits.groupBy("hub", "shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("holders"))
    edits = edits.join(met.where("low != high").select("hub", "shingle", "holders"), ["hub", "shingle"])
    own = Window.partitionBy("id", "hub")
    edits = edits.withColumn("place", F.row_number().over(own.orderBy("holders", "shingle"))).withColumn("edits", F.count("*").over(own))
    edits = stored(edits, "shared_edits")
    rare = edits.where("component != main and place <= edits - needed + 1")
    # Both lists are in the same order, so the first shared edit has all the others behind it on either side.
    enough_left = "7 * (1 + least(x.edits - x.place, y.edits - y.place)) >= 3 * (x.n_shingles + y.n_shingles) - 7 * least(x.shared, y.shared)"
    edited = rare.alias("x").join(edits.alias("y"), ["hub", "shingle"]).where(different).where(enough_left).where(may_be_similar("x.", "y."))

    pair = [F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b")]
    return apart.select(*pair).union(edited.select(*pair)).distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups documents that are linked by similar word shingles.

    Two documents are linked when the Jaccard similarity of their sets of
    five-word shingles is at least 0.75; a shorter text counts as one shingle.
    Returns one row per document: the id, ``n_shingles`` (size of its set),
    ``component_id`` (smallest id reachable over links) and ``kept`` (whether
    that is its own).  Null, empty and blank texts have no shingle and no
    links.  Rows without an id are left out; rows that repeat an id each get
    their own row, and their texts belong to one document.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    kind = dict(docs.dtypes)["id"]
    sketches = stored(docs.mapInArrow(sketch_batches, SKETCH.format(id=kind)), "sketches")

    # Documents with equal sets form a class; its smallest id stands for it.
    same_set = ["set_a", "set_b", "n_shingles"]
    classes = sketches.where("n_shingles > 0").groupBy(*same_set).agg(F.min("id").alias("first"))
    classes = stored(classes, "shingle_classes")
    firsts = sketches.join(classes, same_set).where("id = first").dropDuplicates(["id"])
    members = firsts.select("id", *SKETCH_BITS, F.explode("bands").alias("band"))

    # The most central member of each bucket, its hub, is compared with all others.
    sizes = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(members.join(sizes, "band"), "shared_bands")
    central = members.groupBy("id").agg(F.sum("size").alias("central"))
    hub = F.max_by(F.struct("id", *SKETCH_BITS), F.struct("central", "id")).alias("hub")
    hubs = members.join(central, "id").groupBy("band").agg(hub)
    members = stored(members.drop("size").join(hubs, "band"), "hubs")
    differing = F.expr("bit_count(bits_a ^ hub.bits_a) + bit_count(bits_b ^ hub.bits_b)")
    stars = members.where(F.col("id") != F.col("hub.id")).where(may_be_similar("", "hub.") | (differing <= HUB_DIFFERING_BITS))
    stars = stored(stars.select(F.col("id").alias("a"), F.col("hub.id").alias("b")).distinct(), "star_pairs")
    needed = members.select("id").distinct()
    texts = docs.join(needed, "id").join(firsts.select("id", "registers", F.col("n_shingles").alias("n")), "id")
    texts = stored(texts.dropDuplicates(["id"]), "candidate_texts")

    near_hub = stored(compared(stars, texts, HUB_SIMILARITY), "star_comparisons")
    links = near_hub.where("linked").select("a", "b")
    groups = connected_components(links)

    done = stars.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    rest = stored(unlinked_pairs(members, near_hub, groups).join(done, ["a", "b"], "left_anti"), "other_pairs")
    if not rest.isEmpty():
        groups = connected_components(links.union(compared(rest, texts).where("linked").select("a", "b")))

    of_class = classes.join(groups.withColumnRenamed("node", "first"), "first", "left")
    found = sketches.select("id", *same_set).join(of_class, same_set, "left")
    component = F.coalesce("component", "first", "id")
    return found.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), (F.col("id") == component).alias("kept"))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stand for their group, with all their columns.

    Of each group of near duplicates the one with the smallest id stays.
    Documents without text, and rows without an id, stay.
    """
    groups = near_duplicate_groups(docs, id_col, text_col)
    dropped = groups.where(~F.col("kept")).select(id_col).distinct()
    return docs.join(dropped, id_col, "left_anti")
