"""Removes passages that already occur in an earlier document, byte by byte.

A document loses every byte covered by a 50-byte string that also starts in a
document with a smaller id.  The strings are found by a suffix sort that is
built column by column over many documents at once: each round puts one more
symbol in front of every text, re-sorts stably by that symbol (which yields the
next column of the Burrows-Wheeler transform) and updates the lengths of the
common prefixes of neighbours.

Whole documents would need as many rounds as the longest has bytes.  So texts
are first cut into overlapping pieces of at most 80 bytes, at the 20-byte
substring with the smallest hash in each 50-byte window.  Equal windows pick
equal substrings, so they meet in the same group of pieces and at the same
distance from that substring.

Before any text is sent, pieces are compared by their hashes.  Of equal pieces
only the one in the smallest document stays; the others are repeated from end
to end.  What stays is sent if its substring still occurs in several documents.
So a passage that very many documents share reaches the sort only once.  Groups
are sorted independently, each in one task, in at most 80 rounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadtrace.llm.tables import stored
from quadtrace.llm.words import mix, span_hashes, text_slices

WINDOW = 50
ANCHOR = 20  # bytes of the substring that places a piece
BEFORE = WINDOW - ANCHOR  # a window starts at most so many bytes before its anchor
PIECE = BEFORE + WINDOW
LATEST = np.iinfo(np.int64).max


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 20 bytes from each position on."""
    words = data.astype(np.uint64)
    for width in (1, 2, 4):  # to the 8 bytes from each position on
        words = words[:-width] | (words[width:] << np.uint64(8 * width))
    n = len(data) - ANCHOR + 1
    a, b, c = words[:n], words[8 : 8 + n], words[12 : 12 + n]
    return mix(mix(a) + b * np.uint64(0x9E3779B97F4A7C15) ^ c * np.uint64(0xC2B2AE3D27D4EB4F))


def pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor hash, hash of the whole, row, anchor position, windows before the anchor and window count of each piece."""
    n = len(data) - WINDOW + 1
    if n < 1:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64, np.int64))
    hashes = anchor_hashes(data)
    smallest = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)  # leftmost of equal ones
    for width in (1, 2, 4, 8):
        smallest = np.minimum(smallest[:-width], smallest[width:])
    smallest = np.minimum(smallest[:n], smallest[BEFORE - 15 : BEFORE - 15 + n])
    anchor = (smallest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    within = np.ones(n + WINDOW, bool)
    for back in offsets[1:-1]:  # windows across two documents
        within[max(back - WINDOW + 1, 0) : back] = False
    start = np.flatnonzero(within[:n])
    anchor = anchor[start]
    first = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(start, prepend=-2) != 1))
    count = np.diff(np.append(first, len(start)))
    start, anchor = start[first], anchor[first]
    row = np.searchsorted(offsets, start, "right") - 1
    whole = span_hashes(data, start, start + count + WINDOW - 1)
    return hashes[anchor], whole, row, anchor - offsets[row], anchor - start, count


def by_bucket(buckets: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """Each bucket that occurs, with the bytes of its part of every column.

    First bytes of all numbers come first, then all second ones: that compresses well.
    """
    order = np.argsort(buckets, kind="stable")
    buckets = buckets[order]
    columns = tuple(column[order] for column in columns)
    first = np.flatnonzero(np.diff(buckets, prepend=-1))
    for a, b in zip(first.tolist(), np.append(first[1:], len(buckets)).tolist()):
        yield int(buckets[a]), *(column[a:b].view(np.uint8).reshape(b - a, -1).T.tobytes() for column in columns)


def joined(table: pa.Table, column: str, kind: type, width: int = 1) -> np.ndarray:
    """A column of all rows, as :func:`by_bucket` packed it, with ``width`` numbers per piece."""
    size = np.dtype(kind).itemsize * width
    rows = np.concatenate([np.frombuffer(part, np.uint8).reshape(size, -1).T for part in table[column].to_pylist()])
    return np.ascontiguousarray(rows).view(kind)


def shared_places(table: pa.Table) -> pa.Table:
    """Of one bucket, the pieces that occur in an earlier document as they are (inverted places), and those
    left whose anchor occurs in more than one document.

    Half of each anchor hash is compared; a chance match only keeps a piece that is not needed.
    """
    kinds = (("hashes", np.uint32), ("wholes", np.uint64), ("docs", np.int64), ("places", np.int64))
    hashes, wholes, docs, places = (joined(table, c, t)[:, 0] for c, t in kinds)
    order = np.lexsort((docs, wholes, hashes))
    hashes, wholes, docs, places = (x[order] for x in (hashes, wholes, docs, places))
    new = np.concatenate([[True], (np.diff(hashes) != 0) | (np.diff(wholes) != 0)])
    earliest = docs[np.flatnonzero(new)][np.cumsum(new) - 1]
    copy = docs > earliest
    copies = pa.table({"doc": docs[copy], "place": ~places[copy]})
    hashes, docs, places = hashes[~copy], docs[~copy], places[~copy]
    first = np.flatnonzero(np.concatenate([[True], np.diff(hashes) != 0]))
    shared = np.minimum.reduceat(docs, first) != np.maximum.reduceat(docs, first)
    keep = np.repeat(shared, np.diff(np.append(first, len(docs))))
    return pa.concat_tables([copies, pa.table({"doc": docs[keep], "place": places[keep]})])


def repeated_spans(table: pa.Table) -> pa.Table:
    """Of one bucket, the byte ranges of each document that an earlier document holds."""
    docs, places = joined(table, "docs", np.int64)[:, 0], joined(table, "places", np.int64)[:, 0]
    text = joined(table, "text", np.uint8, PIECE).T.copy()
    anchor, before, count = places >> 16, (places >> 8) & 255, places & 255
    n = len(docs)
    order, common = np.arange(n), np.zeros(n + 1, np.int32)  # common[i]: prefix shared with the text sorted before
    repeated = np.zeros((n, BEFORE + 3), np.int8)
    for column in range(PIECE - 1, -1, -1):
        symbols = text[column][order]
        move = np.argsort(symbols, kind="stable")
        symbols, order = symbols[move], order[move]
        between = np.stack([move[:-1] + 1, move[1:] + 1], axis=1).ravel()
        if n > 1:
            least = np.minimum.reduceat(common, between)[::2]
            common[1:n] = np.where(symbols[1:] == symbols[:-1], least + 1, 0)
        common[0] = 0
        if column <= BEFORE:  # windows start here
            low = BEFORE - before[order]
            valid = (low <= column) & (column < low + count[order])
            group = np.flatnonzero(common[:n] < WINDOW)
            earliest = np.minimum.reduceat(np.where(valid, docs[order], LATEST), group)
            earliest = np.repeat(earliest, np.diff(np.append(group, n)))
            repeated[order, column + 1] = valid & (docs[order] > earliest)
    change = np.diff(repeated, axis=1)
    piece, start = np.nonzero(change == 1)
    end = np.nonzero(change == -1)[1]
    base = anchor[piece] - BEFORE
    return pa.table({"doc": docs[piece], "start": base + start, "end": base + end + WINDOW - 1})


def repeated_ranges(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc, ranges): for each document that has any, the byte ranges found in earlier ones; ranges may overlap."""
    spark = docs.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).where("doc is not null")

    def place_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, data, offsets in text_slices(batch.column(1)):
                hashes, wholes, row, anchor, before, count = pieces(data, offsets)
                if len(hashes):
                    rows = by_bucket((hashes % np.uint64(buckets)).astype(np.int64), hashes.astype(np.uint32), wholes, ids[first + row], anchor << 16 | before << 8 | count)
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names=["bucket", "hashes", "wholes", "docs", "places"])

    def cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch.column(0).to_numpy(), batch.column(2)
            ends, all_places = found.offsets.to_numpy(), found.values.to_numpy()
            for first, data, offsets in text_slices(batch.column(1)):
                part = ends[first : first + len(offsets)]
                places = all_places[part[0] : part[-1]]
                row = np.repeat(np.arange(len(offsets) - 1), np.diff(part))
                padded = np.concatenate([np.zeros(BEFORE, np.uint8), data, np.zeros(WINDOW, np.uint8)])
                for a in range(0, len(places), 50_000):
                    place, of = places[a : a + 50_000], row[a : a + 50_000]
                    at = offsets[of] + (place >> 16)
                    text = np.lib.stride_tricks.sliding_window_view(padded, PIECE)[at].copy()
                    bucket = anchor_hashes_at(text) % np.uint64(buckets)
                    low = BEFORE - ((place >> 8) & 255)
                    columns = np.arange(PIECE)
                    text[(columns < low[:, None]) | (columns >= (low + (place & 255) + WINDOW - 1)[:, None])] = 0
                    rows = by_bucket(bucket.astype(np.int64), ids[first + of], place, text)
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names=["bucket", "docs", "places", "text"])

    placed = docs.mapInArrow(place_pieces, "bucket long, hashes binary, wholes binary, docs binary, places binary")
    shared = placed.groupBy("bucket").applyInArrow(shared_places, "doc long, place long")
    shared = stored(shared.groupBy("doc").agg(F.collect_list("place").alias("places")), "shared_places")
    open_places = shared.select("doc", F.filter("places", lambda p: p >= 0).alias("places")).where(F.size("places") > 0)
    cut = docs.join(open_places, "doc").select("doc", "text", "places")
    cut = cut.mapInArrow(cut_pieces, "bucket long, docs binary, places binary, text binary")
    spans = cut.groupBy("bucket").applyInArrow(repeated_spans, "doc long, start long, end long")
    found = spans.groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    start = "shiftright(~p, 16) - (shiftright(~p, 8) & 255)"
    whole = F.expr(f"transform(filter(places, p -> p < 0), p -> struct({start} AS start, {start} + (~p & 255) + {WINDOW - 1} AS end))")
    both = found.unionByName(shared.select("doc", whole.alias("ranges")).where(F.size("ranges") > 0))
    return both.groupBy("doc").agg(F.flatten(F.collect_list("ranges")).alias("ranges"))


def anchor_hashes_at(text: np.ndarray) -> np.ndarray:
    """The anchor hash of each piece, whose anchor stands at a fixed column."""
    a, b, c = (np.ascontiguousarray(text[:, BEFORE + k : BEFORE + k + 8]).view(np.uint64)[:, 0] for k in (0, 8, 12))
    return mix(mix(a) + b * np.uint64(0x9E3779B97F4A7C15) ^ c * np.uint64(0xC2B2AE3D27D4EB4F))


def without_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What is left of each document when passages of earlier documents are removed.

    Returns (id, n_bytes, n_removed, n_spans, kept): the size of the text in
    UTF-8 bytes, how many bytes went, in how many maximal runs, and the
    remaining bytes joined together.  All strings are judged on the input.  Ids are
    whole numbers; rows without one keep their text.  Null texts are empty.  Rows
    that repeat an id count as one document for matching.
    """
    ranges = stored(repeated_ranges(docs, id_col, text_col), "repeated_ranges")
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).join(ranges, "doc", "left")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, spans, kept = [], [], [], []
            found = batch.column(2)
            for i, text in enumerate(batch.column(1).cast(pa.binary()).fill_null(b"")):
                data = np.frombuffer(text.as_py(), np.uint8)
                sizes.append(len(data))
                cover = np.zeros(len(data) + 1, np.int32)
                if found[i].is_valid:
                    part = found[i].values
                    np.add.at(cover, part.field("start").to_numpy(), 1)
                    np.add.at(cover, part.field("end").to_numpy(), -1)
                gone = np.cumsum(cover)[:-1] > 0
                removed.append(int(gone.sum()))
                spans.append(int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)))
                kept.append(data[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                names=[id_col, "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return rows.select("doc", "text", "ranges").mapInArrow(remove, f"`{id_col}` long, n_bytes long, n_removed long, n_spans long, kept binary")
