"""Quality rules: plain limits on a text's statistics, then robust multivariate outliers.

Texts that pass the plain limits become vectors of four smoothed rates.  For
each language and source, the minimum covariance determinant gives the centre
and spread of the tightest three quarters of the vectors, which the odd rest
cannot pull away; texts that lie far outside by Mahalanobis distance are
rejected.

The estimate takes concentration steps: measure every text's distance, keep
the nearest three quarters, take their mean and covariance, repeat.  A step is
one aggregation by source and distance class, so all texts take part however
many one source has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadtrace.llm.tables import stored
from quadtrace.llm.words import BASE, SPACE, mix, span_hashes, text_slices, word_bounds

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WIDTH = 8  # words

RATES = ("word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")  # each per word
SMOOTHING_WORDS = 50  # a rate counts as if so many words at the group's own rate were added
TOLERANCES = (0.03, 0.03, 0.03, 0.1)  # spread in each dimension that is never held against a text
CORE_SHARE = 0.75
MIN_GROUP = 60  # texts; smaller sources are judged together with others of their language
STEPS = 12
CLASSES = 50  # distance classes for each factor of e
CHI2_MEDIAN = 3.357  # median of the chi-square distribution with four degrees of freedom
MAX_DISTANCE = 40.0  # squared; one text in twenty million lies further out if the rates are normal

SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True


def repeats(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item: whether its row holds it twice or more, and whether an equal one came earlier."""
    order = np.lexsort((hashes, rows))  # stable, so equal items stay in text order
    r, h = rows[order], hashes[order]
    same = np.append((r[1:] == r[:-1]) & (h[1:] == h[:-1]), False)
    again = np.zeros(len(rows), bool)
    later = np.zeros(len(rows), bool)
    after = np.concatenate([[False], same[:-1]]) if len(same) else same
    again[order] = same | after
    later[order] = after
    return again, later


def slice_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Statistics of each text of a slice: words, their characters, symbols, repeated lines, repeated words."""
    n = len(offsets) - 1
    starts, ends = word_bounds(data, offsets, SPACE)
    row = np.searchsorted(offsets, starts, "right") - 1
    first = np.searchsorted(starts, offsets)
    characters = np.zeros(len(data) + 1, np.int64)
    np.cumsum(((data & 0xC0) != 0x80) & ~SPACE[data], out=characters[1:])
    symbols = np.zeros(len(data) + 1, np.int64)
    np.cumsum(SYMBOL[data], out=symbols[1:])

    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < len(data)]
    borders = np.unique(np.concatenate([offsets, breaks]))
    line_ends = np.where(data[line_starts] == 10, line_starts, borders[np.searchsorted(borders, line_starts, "right")])
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    line_row = np.searchsorted(offsets, line_starts, "right") - 1
    _, earlier = repeats(line_row, span_hashes(data, line_starts, line_ends))

    hashes = span_hashes(data, starts, ends)
    windows = max(len(hashes) - REPEAT_WIDTH + 1, 0)
    rolled = np.zeros(windows, np.uint64)
    for k in range(REPEAT_WIDTH):
        rolled = rolled * np.uint64(BASE) + hashes[k : k + windows]
    inside = np.flatnonzero(row[:windows] == row[REPEAT_WIDTH - 1 :][:windows])
    again, _ = repeats(row[inside], mix(rolled[inside]))
    marks = np.zeros(len(hashes) + 1, np.int64)
    found = inside[again]
    np.add.at(marks, found, 1)
    np.add.at(marks, found + REPEAT_WIDTH, -1)
    covered = np.cumsum(marks)[:-1] > 0
    return np.stack(
        [
            np.diff(first),
            characters[offsets[1:]] - characters[offsets[:-1]],
            symbols[offsets[1:]] - symbols[offsets[:-1]],
            np.bincount(line_row[earlier], minlength=n),
            np.bincount(row[covered], minlength=n),
        ]
    )


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [slice_statistics(data, offsets) for _, data, offsets in text_slices(batch.column(1))]
        if parts:
            counts = [pa.array(c.astype(np.int64)) for c in np.concatenate(parts, axis=1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *counts], names=["row", "n_words", *RATES])


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every row (as ``row``, without its text) with its statistics and ``base_failed``.

    A null text has no words.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col])
    rows = docs.select(row.alias("row"), F.col(text_col).alias("text"))
    counts = ", ".join(f"{c} long" for c in ("n_words", *RATES))
    stats = rows.mapInArrow(_statistics, f"row {rows.schema['row'].dataType.simpleString()}, {counts}")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return stats.withColumn("base_failed", failed)


def _grouped(stats: DataFrame, lang: Column, source: Column) -> DataFrame:
    """Adds ``grp``: language and source, or what the language's small sources are joined in."""

    def key(*parts: Column) -> Column:  # nulls are values of their own
        return F.to_json(F.array(*[F.coalesce(p.cast("string"), F.lit("\0")) for p in parts]))

    stats = stats.withColumns({"_own": key(lang, source), "_lang": key(lang)})
    sizes = stats.where("NOT base_failed").groupBy("_own", "_lang").count()
    small = F.col("count") < MIN_GROUP
    rest = F.sum(F.when(small, F.col("count"))).over(Window.partitionBy("_lang"))
    group = F.when(~small, F.col("_own")).when(rest >= MIN_GROUP, F.col("_lang")).otherwise(F.lit("rest"))
    return stats.join(sizes.select("_own", group.alias("grp")), "_own", "left").drop("_own", "_lang")


def _vectors(stats: DataFrame) -> DataFrame:
    """Adds x0 to x3: the rates of a text, drawn towards its group's and evened out."""
    sums = stats.where("NOT base_failed").groupBy("grp").agg(F.sum("n_words").alias("_w"), *[F.sum(c).alias(f"_{c}") for c in RATES])
    j = stats.join(sums, "grp", "left")
    rates = {c: (F.col(c) + SMOOTHING_WORDS * F.col(f"_{c}") / F.col("_w")) / (F.col("n_words") + SMOOTHING_WORDS) for c in RATES}
    evened = [F.log(rates["word_chars"]), *[F.sqrt(rates[c]) for c in RATES[1:]]]
    return j.withColumns({f"x{i}": x for i, x in enumerate(evened)}).drop("_w", *[f"_{c}" for c in RATES])


P = len(RATES)
PAIRS = [(i, j) for i in range(P) for j in range(i, P)]
ESTIMATE = "grp string, start int, centre array<double>, inverse array<double>, log_det double, n long"


def _estimates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mean and inverse covariance of each group from its sums."""
    for batch in batches:
        rows = []
        for r in batch.to_pylist():
            mean = np.array(r["sums"]) / r["kept"]
            cov = np.diag(np.square(TOLERANCES))
            for (i, j), s in zip(PAIRS, r["products"]):
                c = s / r["kept"] - mean[i] * mean[j]
                cov[i, j] += c
                cov[j, i] += c if i != j else 0.0
            inverse = np.linalg.inv(cov)
            weights = [float(inverse[i, j]) * (1 if i == j else 2) for i, j in PAIRS]
            rows.append({"grp": r["grp"], "start": r["start"], "centre": mean.tolist(), "inverse": weights, "log_det": float(np.linalg.slogdet(cov)[1]), "n": r["n"]})
        doubles = pa.list_(pa.float64())
        kind = [("grp", pa.string()), ("start", pa.int32()), ("centre", doubles), ("inverse", doubles), ("log_det", pa.float64()), ("n", pa.int64())]
        yield pa.RecordBatch.from_pylist(rows, pa.schema(kind))


def _moments() -> list[Column]:
    x = [F.col(f"x{i}") for i in range(P)]
    return [F.array(*[F.sum(v) for v in x]).alias("sums"), F.array(*[F.sum(x[i] * x[j]) for i, j in PAIRS]).alias("products")]


def _distance() -> Column:
    """Squared Mahalanobis distance from the joined estimate."""
    off = [F.col(f"x{i}") - F.col("centre")[i] for i in range(P)]
    total = F.lit(0.0)
    for k, (i, j) in enumerate(PAIRS):
        total = total + F.col("inverse")[k] * off[i] * off[j]
    return F.greatest(total, F.lit(1e-9))


def _core(vectors: DataFrame, estimates: DataFrame) -> DataFrame:
    """One concentration step: the estimate from each group's nearest three quarters."""
    j = vectors.join(estimates, "grp").withColumn("class", F.floor(F.log(_distance()) * CLASSES))
    classes = j.groupBy("grp", "start", "n", "class").agg(F.count(F.lit(1)).alias("kept"), *_moments())
    before = F.sum("kept").over(Window.partitionBy("grp", "start").orderBy("class").rowsBetween(Window.unboundedPreceding, -1))
    core = classes.withColumn("_before", F.coalesce(before, F.lit(0))).where(F.col("_before") < CORE_SHARE * F.col("n"))

    def added(name: str, size: int) -> Column:
        return F.array(*[F.sum(F.col(name)[i]) for i in range(size)]).alias(name)

    sums = core.groupBy("grp", "start", "n").agg(F.sum("kept").alias("kept"), added("sums", P), added("products", len(PAIRS)))
    return sums.mapInArrow(_estimates, ESTIMATE)


def _first_estimates(vectors: DataFrame) -> DataFrame:
    """Two starts for each group: all vectors, and those near the median in every dimension."""
    middle = vectors.groupBy("grp").agg(*[F.percentile_approx(f"x{i}", [0.2, 0.8], 1000).alias(f"q{i}") for i in range(P)])
    near = F.lit(True)
    for i in range(P):
        near = near & F.col(f"x{i}").between(F.col(f"q{i}")[0], F.col(f"q{i}")[1])
    j = vectors.join(middle, "grp")
    starts = j.withColumn("start", F.explode(F.when(near, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))))
    sums = starts.groupBy("grp", "start").agg(F.count(F.lit(1)).alias("kept"), *_moments())
    sizes = sums.withColumn("n", F.max("kept").over(Window.partitionBy("grp")))
    return sizes.mapInArrow(_estimates, ESTIMATE)


def judged(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Every row with its statistics and whether it is kept.

    Returns (row, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, distance, kept); ``row`` holds the other columns.  Null
    languages and sources are groups of their own, repeated rows are judged
    alike, and groups too small for an estimate keep all that passes the plain
    limits (distance NULL).
    """
    row = F.col("row")
    stats = stored(text_statistics(docs, text_col), "text_statistics")
    stats = stored(_vectors(_grouped(stats, row[lang_col], row[source_col])), "text_vectors")
    vectors = stats.where("NOT base_failed").select("grp", *[f"x{i}" for i in range(P)])
    estimates = stored(_first_estimates(vectors), "text_estimates")
    for _ in range(STEPS):
        estimates = stored(_core(vectors, estimates), "text_estimates")
    tightest = F.min_by(F.struct("centre", "inverse", "n"), F.struct("log_det", "start"))
    best = stored(estimates.groupBy("grp").agg(tightest.alias("e")).select("grp", "e.*").where(F.col("n") >= MIN_GROUP), "text_estimates")
    middle = vectors.join(best, "grp").groupBy("grp").agg(F.percentile_approx(_distance(), 0.5, 10_000).alias("median"))
    scaled = _distance() / F.greatest(F.col("median") / CHI2_MEDIAN, F.lit(1.0))
    out = stats.join(best.join(middle, "grp"), "grp", "left").withColumn("distance", F.when(~F.col("base_failed") & F.col("centre").isNotNull(), scaled))
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= MAX_DISTANCE)
    return out.select("row", "n_words", *RATES, "base_failed", "distance", kept.alias("kept"))
