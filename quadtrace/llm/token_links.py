"""How the tokens of two tokenizers correspond, counted over a whole corpus.

Each text is encoded both ways.  Where an A token and a B token end at the same
byte they are linked, and these places cut the text into groups that hold the
same bytes in both encodings.  A link is worth more the more often its id pair
is linked anywhere, so every pair has to be counted before any text can be
valued.

The pairs of a text are too many to group one by one.  Tasks gather them as
records (pair, text, times), deal them by B id into a few buckets and write each
bucket as a sorted run of small Zstandard blocks.  Counting merges the runs of a
bucket with a heap, block by block.  All pairs of one B id then lie side by side,
which gives its most frequent partner, and a second pass over the runs returns
to every text what its links are worth.  Buckets with many records are counted
in slices whose counts are added, so a B id found everywhere is no burden for
one task.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from quadtrace.llm.tables import stored

BUCKETS = 16
FLUSH_LINKS = 2_000_000  # links a task gathers before it writes runs
BLOCK_RECORDS = 16_384
SLICE_RECORDS = 8_000_000  # records counted by one task, about 130 MB
LONG_BLANKS = 50_000  # the faster library gives up on white space of some hundred thousand characters
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else the next free one."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


@dataclass
class Encoders:
    """Both tokenizers with the bytes of each token."""

    a: object
    a_any: object  # the same vocabulary in a slower library that takes white space of any length
    b: object
    a_bytes: list[bytes]
    b_bytes: list[bytes]
    a_size: np.ndarray
    b_size: np.ndarray
    labels: list[bytes]  # the ids as text with what follows them: A ',' A '|' B ',' B ';'


@lru_cache(maxsize=1)
def load(a_file: str, b_file: str) -> Encoders:
    """Reads a byte-level BPE vocabulary whose ids follow the order of its merges, and a SentencePiece model."""
    import sentencepiece
    import tiktoken
    from tokenizers import Tokenizer

    a_any = Tokenizer.from_file(a_file)
    a_any.encode_special_tokens = True
    with open(a_file, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"] for t in spec.get("added_tokens", [])}
    letters = byte_letters()
    ranks = {bytes(letters[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in spec["model"]["merges"]]
    order = [spec["model"]["vocab"][m] for m in merged]
    if order != sorted(order):
        raise ValueError(f"{a_file}: ids don't follow the order of the merges")
    a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    a_bytes = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        a_bytes[i] = token
    b = sentencepiece.SentencePieceProcessor(model_file=b_file)
    b_bytes = [
        bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(b.id_to_piece(list(range(b.get_piece_size()))))
    ]
    labels = [b"%d%s" % (i, after) for n, ends in ((len(a_bytes), b",|"), (len(b_bytes), b",;")) for i in range(n) for after in (ends[:1], ends[1:])]
    sizes = [np.array([len(t) for t in tokens], np.int64) for tokens in (a_bytes, b_bytes)]
    return Encoders(a, a_any, b, a_bytes, b_bytes, *sizes, labels)


def encoded(text: str, e: Encoders) -> tuple[np.ndarray, np.ndarray] | None:
    """A and B ids of a text, or None if either encoding does not hold exactly its bytes after a space."""
    whole = " " + text
    if len(text) > LONG_BLANKS and re.search(rf"\s{{{LONG_BLANKS}}}", text):
        a = e.a_any.encode(whole, add_special_tokens=False).ids
    else:
        a = e.a.encode_ordinary(whole)
    b = e.b.encode(text, num_threads=1)
    raw = whole.encode()
    if b"".join(map(e.a_bytes.__getitem__, a)) != raw or b"".join(map(e.b_bytes.__getitem__, b)) != raw:
        return None
    return np.array(a, np.int64), np.array(b, np.int64)


def links(a: np.ndarray, b: np.ndarray, e: Encoders) -> tuple[np.ndarray, np.ndarray]:
    """Places of the A and B tokens that end at the same byte."""
    a_end, b_end = np.cumsum(e.a_size[a]), np.cumsum(e.b_size[b])
    at = np.searchsorted(b_end, a_end)  # both end with the text, so this never runs past the end
    linked = np.flatnonzero(b_end[at] == a_end)
    return linked, at[linked]


def group_text(a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray, e: Encoders) -> bytes:
    """The groups as ``a1,a2|b1;a3|b2,b3``."""
    labels = np.empty(len(a) + len(b), np.int64)
    a_group = np.searchsorted(a_last, np.arange(len(a)))
    b_group = np.searchsorted(b_last, np.arange(len(b)))
    a_at = np.arange(len(a)) + np.append(0, b_last + 1)[a_group]
    b_at = np.arange(len(b)) + a_last[b_group] + 1
    labels[a_at] = 2 * a
    labels[a_at[a_last]] += 1
    labels[b_at] = 2 * (b + len(e.a_bytes))
    labels[b_at[b_last]] += 1
    return b"".join(map(e.labels.__getitem__, labels.tolist()))[:-1]


# Runs: sorted records (pair, text, times) in compressed blocks ---------------------


def packed(pairs: np.ndarray, texts: np.ndarray, times: np.ndarray) -> list[bytes]:
    press = zstandard.ZstdCompressor(level=3)
    blocks = []
    for i in range(0, len(pairs), BLOCK_RECORDS):
        p, d, t = (x[i : i + BLOCK_RECORDS] for x in (pairs, texts, times))
        blocks.append(press.compress(np.diff(p, prepend=0).astype("<i8").tobytes() + d.astype("<u4").tobytes() + t.astype("<u4").tobytes()))
    return blocks


def unpacked(block: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    raw = zstandard.ZstdDecompressor().decompress(block)
    n = len(raw) // 16
    return np.cumsum(np.frombuffer(raw, "<i8", n)), np.frombuffer(raw, "<u4", n, 8 * n), np.frombuffer(raw, "<u4", n, 12 * n)


def runs_of(pairs: np.ndarray, texts: np.ndarray) -> Iterator[tuple[int, int, list[bytes]]]:
    """(bucket, records, blocks) of the links of some texts, equal ones of a text as one record."""
    bucket = (pairs >> 32) % BUCKETS
    for k in np.unique(bucket).tolist():
        own = bucket == k
        order = np.argsort(pairs[own], kind="stable")  # texts stay in order
        p, d = pairs[own][order], texts[own][order]
        first = np.flatnonzero((np.diff(p, prepend=-1) != 0) | (np.diff(d, prepend=-1) != 0))
        yield k, len(first), packed(p[first], d[first], np.diff(first, append=len(p)))


def merged_counts(runs: list[list[bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct pairs in rising order with their counts, from a k-way merge that holds one block of each run."""
    heads: list[tuple[np.ndarray, np.ndarray]] = [None] * len(runs)  # type: ignore[list-item]
    place = [0] * len(runs)
    heap: list[tuple[int, int]] = []

    def fill(i: int) -> None:
        pairs, _, times = unpacked(runs[i][place[i]])
        heads[i] = (pairs, times)
        place[i] += 1
        heapq.heappush(heap, (int(pairs[-1]), i))

    for i in range(len(runs)):
        fill(i)
    rest = (np.zeros(0, np.int64), np.zeros(0, np.int64))
    while heap:
        # No later block holds a pair below the smallest last pair of the blocks at hand.
        end, i = heapq.heappop(heap)
        parts = [rest]
        for k, head in enumerate(heads):
            if head is not None:
                cut = int(np.searchsorted(head[0], end, "left" if k != i else "right"))
                if cut:
                    parts.append((head[0][:cut], head[1][:cut]))
                    heads[k] = (head[0][cut:], head[1][cut:])
        heads[i] = None  # type: ignore[call-overload]
        if place[i] < len(runs[i]):
            fill(i)
        pairs = np.concatenate([p for p, _ in parts])
        distinct, where = np.unique(pairs, return_inverse=True)
        counts = np.bincount(where, np.concatenate([t for _, t in parts])).astype(np.int64)
        done = int(np.searchsorted(distinct, end)) if heap else len(distinct)
        yield distinct[:done], counts[:done]
        rest = (distinct[done:], counts[done:])


# Spark jobs --------------------------------------------------------------------------

DOC_COLUMNS = "n_a long, n_b long, n_groups long, groups string, groups_sha256 string"


def _encode(a_file: str, b_file: str, row_type: pa.DataType, keep_groups: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        e = load(a_file, b_file)
        context = TaskContext.get()
        key = (context.partitionId() if context else 0) << 40
        schema = pa.schema(
            [("row", row_type), ("key", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("groups", pa.string()), ("groups_sha256", pa.string()),
             ("bucket", pa.int32()), ("records", pa.int64()), ("blocks", pa.list_(pa.binary()))]
        )
        pairs, texts, first, gathered = [], [], key, 0

        def flush() -> pa.RecordBatch:
            found = list(runs_of(np.concatenate(pairs), np.concatenate(texts)))
            return pa.RecordBatch.from_pylist([{"key": first, "bucket": k, "records": n, "blocks": blocks} for k, n, blocks in found], schema)

        for batch in batches:
            docs = []
            for text in batch.column(1).cast(pa.binary()):
                raw = text.as_py()
                ids = encoded(raw.decode("utf-8", "replace"), e) if raw else None
                if ids is None:
                    docs.append((key, 0, 0, 0, None, ""))
                else:
                    a, b = ids
                    a_last, b_last = links(a, b, e)
                    groups = group_text(a, b, a_last, b_last, e)
                    docs.append((key, len(a), len(b), len(a_last), groups.decode() if keep_groups else None, hashlib.sha256(groups).hexdigest()))
                    pairs.append((b[b_last] << 32) | a[a_last])
                    texts.append(np.full(len(a_last), key - first, np.int64))
                    gathered += len(a_last)
                key += 1
                if gathered >= FLUSH_LINKS:
                    yield flush()
                    pairs, texts, first, gathered = [], [], key, 0
            columns = [pa.array(c, f.type) for c, f in zip(zip(*docs), list(schema)[1:7])]
            if docs:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns, *[pa.nulls(len(docs), f.type) for f in list(schema)[7:]]], schema=schema)
        if gathered:
            yield flush()

    return run


def _count(table: pa.Table) -> pa.Table:
    """Counts of the pairs in one slice of a bucket."""
    parts = list(merged_counts(table["blocks"].to_pylist()))
    pairs, counts = (np.concatenate(x) for x in zip(*parts))
    bucket = pa.array(np.full(len(pairs), table["bucket"][0].as_py(), np.int32))
    return pa.table({"bucket": bucket, "pair": pa.array(pairs), "links": pa.array(counts)})


def _value(runs: pa.Table, totals: pa.Table) -> pa.Table:
    """What the links in one slice of a bucket are worth to their texts."""
    pairs, links_ = totals["pair"].to_numpy(), totals["links"].to_numpy()
    order = np.argsort(pairs)
    pairs, links_ = pairs[order], links_[order]
    of_b = np.flatnonzero(np.diff(pairs >> 32, prepend=-1) != 0)
    most = np.repeat(np.maximum.reduceat(links_, of_b), np.diff(of_b, append=len(pairs))) if len(pairs) else links_
    best = links_ == most
    keys, n_best, sums = [], [], []
    for first, blocks in zip(runs["key"].to_pylist(), runs["blocks"].to_pylist()):
        # One array per text of the run; whole numbers, as sums may pass 2**53.
        p, d, t = (np.concatenate(x) for x in zip(*map(unpacked, blocks)))
        at, times = np.searchsorted(pairs, p), t.astype(np.int64)
        text, where = np.unique(d, return_inverse=True)
        for out, value in ((n_best, times * best[at]), (sums, times * links_[at])):
            total = np.zeros(len(text), np.int64)
            np.add.at(total, where, value)
            out.append(total)
        keys.append(text.astype(np.int64) + first)
    return pa.table({"key": pa.array(np.concatenate(keys)), "n_best": pa.array(np.concatenate(n_best)), "count_sum": pa.array(np.concatenate(sums))})


def aligned(docs: DataFrame, a_file: str, b_file: str, text_col: str = "text", keep_groups: bool = False) -> tuple[DataFrame, DataFrame]:
    """Aligns the tokens of every text; returns a table of texts and one of linked id pairs.

    Texts: (row, n_a, n_b, n_groups, n_best, count_sum, groups, groups_sha256),
    ``row`` holding the other columns.  ``n_best`` counts links whose pair is the
    most frequent of its B id, ``count_sum`` adds up the frequency of each link's
    pair, and ``groups`` is filled only with ``keep_groups``.  Texts that are null,
    empty or not encoded byte for byte by both count 0.  Pairs: (a_id, b_id, links).
    Repeated rows count each time.
    """
    row = F.struct(F.lit(None).cast("int").alias("_"), *[F.col(f"`{c}`") for c in docs.columns if c != text_col])
    rows = docs.select(row.alias("row"), F.col(text_col).alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    encode = _encode(os.path.abspath(a_file), os.path.abspath(b_file), to_arrow_type(rows.schema["row"].dataType), keep_groups)
    schema = f"row {kind}, key long, {DOC_COLUMNS}, bucket int, records long, blocks array<binary>"
    both = stored(rows.mapInArrow(encode, schema), "token_runs")
    texts, runs = both.where("bucket IS NULL").drop("bucket", "records", "blocks"), both.where("bucket IS NOT NULL")

    slices = runs.groupBy("bucket").agg(F.ceil(F.sum("records") / SLICE_RECORDS).cast("int").alias("slices"))
    slices = stored(slices, "token_slices")  # a row per bucket
    sliced = runs.join(F.broadcast(slices), "bucket").select("bucket", F.pmod(F.xxhash64("key"), "slices").cast("int").alias("slice"), "key", "blocks")
    counts = sliced.groupBy("bucket", "slice").applyInArrow(_count, "bucket int, pair long, links long")
    totals = stored(counts.groupBy("bucket", "pair").agg(F.sum("links").alias("links")), "token_pairs")
    spread = totals.join(F.broadcast(slices), "bucket").select("bucket", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), "pair", "links")
    worth = sliced.groupBy("bucket", "slice").cogroup(spread.groupBy("bucket", "slice")).applyInArrow(_value_if_any, "key long, n_best long, count_sum long")
    sums = worth.groupBy("key").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    found = texts.join(sums, "key", "left").select(
        "row", "n_a", "n_b", "n_groups", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")], "groups", "groups_sha256"
    )
    low = F.lit((1 << 32) - 1)
    return found, totals.select(F.col("pair").bitwiseAND(low).alias("a_id"), F.shiftright("pair", 32).alias("b_id"), "links")


def _value_if_any(runs: pa.Table, totals: pa.Table) -> pa.Table:
    """A slice that got no run has pairs but no texts."""
    if runs.num_rows:
        return _value(runs, totals)
    return pa.table({c: pa.array([], pa.int64()) for c in ("key", "n_best", "count_sum")})
