"""Language identification with error-correcting output codes.

Every language gets a codeword of bits, and one n-gram classifier learns each
bit.  A text's language is the codeword with the smallest loss, summed over the
bits and weighted by how reliable each bit's classifier is; one wrong bit is
outvoted by the others.  Where two codewords come close, the text is flagged
as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadtrace.llm.tables import stored
from quadtrace.llm.words import LOWER, NOT_ALPHANUMERIC, text_slices

TEXTS_PER_LANGUAGE = 600  # labelled documents per language the model is fitted on, at most
SNIPPET_BYTES = (12, 60)  # pieces of the same documents, so that short texts are learned too
BUCKETS = 1 << 13
STEPS = 150
AMBIGUOUS_SCORE = 0.6
UNKNOWN = "und"
GRAM_BYTE = LOWER.copy()
GRAM_BYTE[NOT_ALPHANUMERIC] = 32
GRAM_BYTE[48:58] = 32


@dataclass
class CodeModel:
    languages: list[str]
    codes: np.ndarray  # languages x bits, -1 or 1
    weights: np.ndarray  # buckets x bits
    bias: np.ndarray
    reliability: np.ndarray  # per bit

    def decode(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best language of each row and its share against the others."""
        margin = features @ self.weights + self.bias
        loss = np.logaddexp(0, -margin[:, None, :] * self.codes[None]) @ self.reliability
        odds = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return loss.argmin(axis=1), 1 / odds.sum(axis=1)


def codewords(n: int) -> np.ndarray:
    """One codeword per language: all splits of up to 5 languages, else random balanced bits."""
    if n <= 5:
        bits = [[(split >> i) & 1 for i in range(n)] for split in range(1, 2 ** max(n - 1, 1))]
    else:
        bits = np.random.default_rng(n).permuted(np.tile(np.arange(n) % 2, (12 * n.bit_length(), 1)), axis=1)
    return np.array(bits).T * 2.0 - 1


def gram_features(column: pa.Array) -> Iterator[np.ndarray]:
    """Per slice of texts a matrix of hashed byte trigrams, damped and of length one."""
    for _, data, offsets in text_slices(column):
        grams = np.full(len(data) + 2, 32, np.int64)
        grams[1:-1] = GRAM_BYTE[data]
        grams = ((grams[:-2] * 961 + grams[1:-1] * 31 + grams[2:]) * 40503 >> 4) % BUCKETS
        for first in range(0, len(offsets) - 1, 512):
            part = offsets[first : first + 513]
            rows = np.repeat(np.arange(len(part) - 1), np.diff(part))
            counts = np.bincount(rows * BUCKETS + grams[part[0] : part[-1]], minlength=(len(part) - 1) * BUCKETS)
            table = np.sqrt(counts.astype(np.float32)).reshape(-1, BUCKETS)
            yield table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)


def fit(texts: list[str], languages: list[str]) -> CodeModel:
    """Fits one logistic classifier per bit of the codewords."""
    known = sorted(set(languages))
    label = np.searchsorted(known, languages)
    pieces, source = list(texts), list(range(len(texts)))
    draw = np.random.default_rng(5)
    for size in SNIPPET_BYTES:
        for i, text in enumerate(texts):
            start = int(draw.integers(0, max(len(text) - size, 0) + 1))
            pieces.append(text[start : start + size])
            source.append(i)
    x = np.concatenate(list(gram_features(pa.array(pieces, pa.string()))))
    codes = codewords(len(known))
    target = codes[label[source]]
    weights, bias = np.zeros((BUCKETS, codes.shape[1]), np.float32), np.zeros(codes.shape[1], np.float32)
    speed, push = np.zeros_like(weights), np.zeros_like(bias)
    for _ in range(STEPS):
        slope = (-target / (1 + np.exp(np.clip(target * (x @ weights + bias), -30, 30))) / len(x)).astype(np.float32)
        speed = 0.9 * speed - 8.0 * (x.T @ slope + 1e-5 * weights)
        push = 0.9 * push - 1.0 * slope.sum(axis=0)
        weights, bias = weights + speed, bias + push
    right = (np.sign(x @ weights + bias) == target).mean(axis=0)
    return CodeModel(known, codes, weights, bias, np.maximum(2 * right - 1, 0.05))


def trained(docs: DataFrame, usable: Column, id_col: str = "doc_id", text_col: str = "text", language_col: str = "lang") -> CodeModel | None:
    """A model fitted on at most 600 documents of each language for which ``usable`` holds.

    Which ones is decided by a hash of the id.  Rows without a text or a language
    are left out; without any, there is no model.
    """
    known = docs.where(usable & F.col(text_col).isNotNull() & F.col(language_col).isNotNull())
    known = known.select(F.col(id_col).alias("id"), F.col(language_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    ids = known.select("id", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= TEXTS_PER_LANGUAGE)
    ids = stored(ids.select("id", "lang").distinct(), "language_labels")
    rows = known.join(ids, ["id", "lang"]).select("text", "lang").toArrow()
    return fit(rows["text"].to_pylist(), rows["lang"].to_pylist()) if len(rows) else None


def identified(docs: DataFrame, model: CodeModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predicts the language of every row's whole text.

    Returns (id, lang_pred, score, ambiguous).  A text that is null or has no
    letter gives ``und`` with score 0, as does every text if there is no model.
    Repeated rows each give a row.
    """
    rows = docs.select(id_col, F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("letters"), text_col)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.decode(x) for x in gram_features(batch.column(2))] if model else []
            if not batch.num_rows:
                continue
            letters = batch.column(1).to_numpy(zero_copy_only=False)
            best, score = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(batch.num_rows, int), np.zeros(batch.num_rows))
            letters = letters & (model is not None)
            names = np.array([*(model.languages if model else []), UNKNOWN], object)
            language = names[np.where(letters, best, len(names) - 1)]
            score = np.where(letters, score, 0.0).astype(float)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(language, pa.string()), pa.array(score), pa.array(score < AMBIGUOUS_SCORE)],
                names=[id_col, "lang_pred", "score", "ambiguous"],
            )

    kind = dict(docs.dtypes)[id_col]
    return rows.mapInArrow(predict, f"`{id_col}` {kind}, lang_pred string, score double, ambiguous boolean")
