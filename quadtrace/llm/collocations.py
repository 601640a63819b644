"""Phrases whose words stand together far more often than apart, by best-first growth.

A phrase's score is a * a / (l * r) for the cut into two parts that gives the
least, where a, l and r count the phrase and its parts.  Phrases grow word by
word.  No phrase is more frequent than its start p, so none that grows from p
scores above f(p) / f(first word of p).  Starts are therefore grown best bound
first, and growth ends for a language as soon as its wanted number of phrases
is settled: everything left could only score less.

Growing a set of starts is one pass over the texts.  Which starts (and which
frequent endings) count is told to the tasks by a bit table of fixed size: a
chance hit only makes a task count a phrase that is dropped afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadtrace.llm.tables import stored
from quadtrace.llm.words import BASE, LOWER, mix, text_slices, word_bounds, word_hashes

MIN_COUNT = 10
TOP = 2000
HEADROOM = 4  # the first growth aims at so many times the wanted phrases, the next ones at as many times more
DROP_PERCENT = 50  # a phrase is dropped if a longer one around it is at least so frequent
SCALE = 1_000_000
TABLE_BITS = 27  # the bit tables take 16 MB each
SLICE_BYTES = 1 << 19  # words are hashed in arrays of some 60 bytes for each byte of a slice

BREAK = np.zeros(256, bool)
BREAK[list(b".,;:!?\n\x0b\x0c\r")] = True
APART = BREAK.copy()
APART[[9, 32]] = True


@dataclass
class Text:
    """Words of some rows in text order: hashes, language of each and whether the next ones follow in the same piece."""

    hashes: np.ndarray
    lang: np.ndarray
    follows: np.ndarray  # whether word i + 1 continues the piece of word i
    spans: np.ndarray  # start and end byte of each word in ``data``
    data: np.ndarray


def _texts(batch: pa.RecordBatch, codes: np.ndarray) -> Iterator[Text]:
    for first, data, offsets in text_slices(batch.column(1), SLICE_BYTES):
        starts, ends = word_bounds(data, offsets, APART)
        if not len(starts):
            continue
        row = np.searchsorted(offsets, starts, "right") - 1
        piece = np.concatenate([[0], np.cumsum(BREAK[data])])[starts]
        follows = np.append((row[1:] == row[:-1]) & (piece[1:] == piece[:-1]), False)
        yield Text(word_hashes(data, starts, ends), codes[first + row], follows, np.stack([starts, ends]), data)


def _slot(lang_key: np.ndarray, *hashes: np.ndarray) -> np.ndarray:
    """A 64-bit key of a phrase in its language; its last bits are the place in a bit table."""
    key = lang_key
    for h in hashes:
        key = mix(key * np.uint64(BASE) + h)
    return key


def _has(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys & np.uint64((1 << TABLE_BITS) - 1)
    return (table[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _lang_codes(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The batch's languages, each row's number among them and each one's 64-bit key."""
    column = batch.column(0).dictionary_encode()
    names = column.dictionary
    keys = np.array([hash_text(n) for n in names.to_pylist()], np.uint64)
    return names, column.indices.to_numpy(zero_copy_only=False), keys


def hash_text(text: str) -> int:
    h = 0
    for b in text.encode():
        h = (h * BASE + b + 1) % 2**64
    return h


def _distinct(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of the first of each distinct code, and how often it occurs."""
    _, first, count = np.unique(codes, return_index=True, return_counts=True)
    return first, count


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names, codes, keys = _lang_codes(batch)
        for t in _texts(batch, codes):
            key = _slot(keys[t.lang], t.hashes)
            at, count = _distinct(key)
            low = LOWER[t.data].tobytes()
            words = [low[s:e] for s, e in t.spans[:, at].T.tolist()]
            columns = [names.take(pa.array(t.lang[at])), pa.array(t.hashes[at].view(np.int64)), pa.array(key[at].view(np.int64)), pa.array(words, pa.binary()), pa.array(count)]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "w1", "key", "word", "f"])


def _phrase_counts(length: int, starts: bytes, ends: bytes):
    """Counts phrases of ``length`` words whose first words are in one table and whose last ones are in the other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start_table, end_table = np.frombuffer(starts.value, np.uint8), np.frombuffer(ends.value, np.uint8)
        for batch in batches:
            names, codes, keys = _lang_codes(batch)
            for t in _texts(batch, codes):
                n = max(len(t.hashes) - length + 1, 0)
                whole = np.ones(n, bool)
                for k in range(length - 1):
                    whole &= t.follows[k : k + n]
                i = np.flatnonzero(whole)
                lang = keys[t.lang[i]]
                i = i[_has(start_table, _slot(lang, *[t.hashes[i + k] for k in range(length - 1)]))]
                i = i[_has(end_table, _slot(keys[t.lang[i]], *[t.hashes[i + k] for k in range(1, length)]))]
                key = _slot(keys[t.lang[i]], *[t.hashes[i + k] for k in range(length)])
                at, count = _distinct(key)
                i = i[at]
                words = [pa.array(t.hashes[i + k].view(np.int64)) for k in range(length)]
                columns = [names.take(pa.array(t.lang[i])), *words, pa.array(key[at].view(np.int64)), pa.array(count)]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", *[f"w{k + 1}" for k in range(length)], "key", "f"])

    return run


def _bit_table(keys: DataFrame):
    """The last bits of ``key`` as a bit table of fixed size, sent to all tasks."""
    place = F.col("key").bitwiseAND((1 << TABLE_BITS) - 1) + 1  # Spark numbers bits and parts from 1
    parts = keys.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    table = bytearray(1 << (TABLE_BITS - 3))
    for r in parts.collect():  # 16 MB at most
        table[(r.part - 1) * len(r.bits) : r.part * len(r.bits)] = r.bits
    return keys.sparkSession.sparkContext.broadcast(bytes(table))


def _counted(texts: DataFrame, length: int, starts: DataFrame, ends: DataFrame) -> DataFrame:
    """Exact counts of the frequent phrases of ``length`` words that grow from ``starts``."""
    words = [f"w{k + 1}" for k in range(length)]
    schema = f"lang string, {', '.join(f'{w} long' for w in words)}, key long, f long"
    found = texts.mapInArrow(_phrase_counts(length, _bit_table(starts), _bit_table(ends)), schema)
    return found.groupBy("lang", *words, "key").agg(F.sum("f").alias("f")).where(F.col("f") >= MIN_COUNT)


def _score(a: str, left: str, right: str) -> Column:
    """floor(SCALE * a * a / (l * r)), exact."""
    return F.expr(f"CAST({SCALE} AS DECIMAL(8,0)) * CAST({a} AS DECIMAL(14,0)) * CAST({a} AS DECIMAL(14,0)) div (CAST({left} AS DECIMAL(14,0)) * CAST({right} AS DECIMAL(14,0)))")


def _pairs_scored(pairs: DataFrame, words: DataFrame) -> DataFrame:
    left = words.select("lang", "w1", F.col("f").alias("l"))
    right = words.select("lang", F.col("w1").alias("w2"), F.col("f").alias("r"))
    j = pairs.withColumnRenamed("f", "a").join(left, ["lang", "w1"]).join(right, ["lang", "w2"])
    return j.select("lang", "w1", "w2", "key", "a", "l", "r", _score("a", "l", "r").alias("score"), F.expr(f"{SCALE} * a div l").alias("bound"))


def _triples_scored(triples: DataFrame, pairs: DataFrame, words: DataFrame) -> DataFrame:
    """Triples with the cut that scores least; of equal ones the first."""
    j = triples.withColumnRenamed("f", "a")
    j = j.join(words.select("lang", "w1", F.col("f").alias("l1")), ["lang", "w1"])
    j = j.join(pairs.select("lang", F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("f").alias("r1")), ["lang", "w2", "w3"])
    j = j.join(pairs.select("lang", "w1", "w2", F.col("f").alias("l2")), ["lang", "w1", "w2"])
    j = j.join(words.select("lang", F.col("w1").alias("w3"), F.col("f").alias("r2")), ["lang", "w3"])
    cuts = [F.struct(_score("a", f"l{k}", f"r{k}").alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")) for k in (1, 2)]
    return j.select("lang", "w1", "w2", "w3", "a", F.least(*cuts).alias("c")).select("lang", "w1", "w2", "w3", "a", "c.l", "c.r", "c.score")


def _to_grow(pairs: DataFrame, floors: DataFrame) -> DataFrame:
    """Pairs that phrases scoring at least their language's ``floor`` can grow from, or that can
    start a triple which makes such a pair drop out."""
    j = pairs.join(floors, "lang")
    running = j.where("score >= floor").groupBy("lang", F.col("w1").alias("w2")).agg(F.min("a").alias("least"))
    j = j.join(running, ["lang", "w2"], "left")
    return j.where((F.col("bound") >= F.col("floor")) | (100 * F.col("a") >= DROP_PERCENT * F.col("least"))).select("lang", "w1", "w2", "key")


def _survivors(pairs: DataFrame, triples: DataFrame, floors: DataFrame) -> DataFrame:
    """Settled phrases: at or above the floor, pairs within frequent enough triples left out."""
    around = [triples.select("lang", F.col(f"w{k}").alias("w1"), F.col(f"w{k + 1}").alias("w2"), "a") for k in (1, 2)]
    most = around[0].union(around[1]).groupBy("lang", "w1", "w2").agg(F.max("a").alias("most"))
    own = pairs.join(most, ["lang", "w1", "w2"], "left").where(F.col("most").isNull() | (100 * F.col("most") < DROP_PERCENT * F.col("a")))
    columns = ["lang", "w1", "w2", "w3", "a", "l", "r", "score"]
    both = own.withColumn("w3", F.lit(None).cast("long")).select(*columns).unionByName(triples.select(*columns))
    return both.join(floors, "lang").where("score >= floor").select(*columns)


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", top: int = TOP) -> DataFrame:
    """Each language's ``top`` phrases of two or three words.

    Returns (lang, rank, phrase, a, l, r, n, score), n being all words of the
    language; best score first, then the more frequent, then the phrase by its
    bytes.  Letters A-Z count as a-z; punctuation and line ends part phrases.  Null texts
    have no words, a null language is ``und``, and repeated rows count each time.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    counted = texts.mapInArrow(_word_counts, "lang string, w1 long, key long, word binary, f long")
    words = stored(counted.groupBy("lang", "w1", "key").agg(F.min("word").alias("word"), F.sum("f").alias("f")), "words")
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    frequent = words.where(F.col("f") >= MIN_COUNT)
    pair_counts = stored(_counted(texts, 2, frequent, frequent), "word_pairs")
    pairs = stored(_pairs_scored(pair_counts, frequent), "word_pairs")

    wanted, aim = totals.select("lang"), HEADROOM * top
    settled = None
    while True:
        place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score")))
        reached = pairs.join(wanted, "lang", "left_semi").select("lang", "score", place.alias("place")).where(F.col("place") == aim)
        floors = wanted.join(reached, "lang", "left").select("lang", F.coalesce("score", F.lit(0)).alias("floor"))
        floors = stored(floors, "phrase_floors")
        triples = _counted(texts.join(floors, "lang", "left_semi"), 3, _to_grow(pairs, floors), pair_counts)
        triples = stored(_triples_scored(stored(triples, "word_triples"), pair_counts, frequent), "word_triples")
        found = stored(_survivors(pairs, triples, floors), "phrases")
        have = found.groupBy("lang").count()
        state = floors.join(have, "lang", "left").withColumn("done", (F.col("floor") == 0) | (F.coalesce("count", F.lit(0)) >= top))
        state = stored(state, "phrase_floors")
        part = found.join(state.where("done"), "lang", "left_semi")
        settled = part if settled is None else settled.unionByName(part)
        wanted, aim = state.where("NOT done").select("lang"), HEADROOM * aim
        if wanted.isEmpty():
            return _ranked(settled, frequent, totals, top)


def _ranked(found: DataFrame, words: DataFrame, totals: DataFrame, top: int) -> DataFrame:
    """The first ``top`` phrases of each language, spelt out."""
    # Only phrases that can still reach the top are spelt out; ties in score and count stay in.
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    first = found.withColumn("_rank", F.rank().over(order)).where(F.col("_rank") <= top).drop("_rank")
    for k in (1, 2, 3):
        spelt = words.select("lang", F.col("w1").alias(f"w{k}"), F.col("word").cast("string").alias(f"s{k}"))
        first = first.join(spelt, ["lang", f"w{k}"], "left")
    phrase = F.concat_ws(" ", "s1", "s2", "s3")
    final = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = first.withColumn("phrase", phrase).withColumn("rank", F.row_number().over(final).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
