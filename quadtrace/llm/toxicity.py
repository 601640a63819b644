"""Toxic documents by multiple-instance learning over their sentences.

Labels exist for documents only.  A sentence gets the score sigmoid(bias + the
weights of its words and word starts), and a document the chance that at least one of its sentences is
toxic: 1 - product(1 - sentence score), the noisy-or.  Fitting that to the
document labels teaches the model which sentences cause them, so it can point
them out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadtrace.llm.tables import stored
from quadtrace.llm.words import NOT_ALPHANUMERIC, text_slices, word_bounds, word_hashes

TRAINING_TEXTS = 4000  # labelled documents the model is fitted on, at most
MIN_TEXTS = 5  # a word counts when so many training texts hold it, three times as often toxic ones as usual
STEPS = 500
WEIGHT_COST = 1.0  # a word must explain the labels of about so many texts to keep a weight
REJECT_SCORE = 0.7
OFFENDING_SCORE = 0.5
WORD_STARTS = (4, 5, 6, 7)  # bytes; inflected and compound words share their start
SENTENCE_END = np.zeros(256, bool)
SENTENCE_END[list(b".!?\n")] = True


@dataclass
class SentenceModel:
    """Word weights of the sentence classifier; ``words`` holds sorted word hashes."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def word_index(self, hashes: np.ndarray) -> np.ndarray:
        """Position of each hash in ``words``; unknown words give its length."""
        at = np.searchsorted(self.words, hashes)
        known = np.append(self.words, np.uint64(0))[at] == hashes
        return np.where(known & (at < len(self.words)), at, len(self.words))


def sentences(column: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Per slice of texts: the hashes of words and word starts, the sentence of each hash,
    each sentence's row, start and end byte, and the row count."""
    for _, data, offsets in text_slices(column):
        starts, ends = word_bounds(data, offsets, NOT_ALPHANUMERIC)
        rows = np.searchsorted(offsets, starts, "right") - 1
        breaks = np.concatenate([[0], np.cumsum(SENTENCE_END[data])])[starts] + rows
        first = np.flatnonzero(np.diff(breaks, prepend=-1))
        number = np.cumsum(np.diff(breaks, prepend=-1) != 0) - 1
        last = np.append(first[1:], len(starts))[: len(first)] - 1
        base = offsets[rows[first]]
        hashes, of_sentence = [word_hashes(data, starts, ends)], [number]
        for length in WORD_STARTS:
            longer = np.flatnonzero(ends - starts > length)
            hashes.append(word_hashes(data, starts[longer], starts[longer] + length))
            of_sentence.append(number[longer])
        yield np.concatenate(hashes), np.concatenate(of_sentence), rows[first], starts[first] - base, ends[last] - base, len(offsets) - 1


def document_scores(sentence_scores: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """The noisy-or of each document's sentences."""
    clean = np.bincount(rows, np.log1p(-np.minimum(sentence_scores, 1 - 1e-12)), n)
    return -np.expm1(clean)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def telling_words(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Sorted hashes of the words that enough texts hold, and toxic ones more often than others.

    Words are counted slice by slice, so memory grows with the vocabulary and not with the texts.
    """
    words, seen, toxic = np.zeros(0, np.uint64), np.zeros(0), np.zeros(0)
    n = 0
    for hashes, number, rows, _, _, k in sentences(texts):
        if len(hashes):
            distinct, word = np.unique(hashes, return_inverse=True)
            in_text = np.unique(rows[number] * len(distinct) + word)
            word, row = in_text % len(distinct), in_text // len(distinct) + n
            counts = np.bincount(word, minlength=len(distinct)), np.bincount(word, labels[row], len(distinct))
            words, where = np.unique(np.concatenate([words, distinct]), return_inverse=True)
            seen, toxic = (np.bincount(where, np.concatenate(x), len(words)) for x in ((seen, counts[0]), (toxic, counts[1])))
        n += k
    return words[(seen >= MIN_TEXTS) & (toxic >= 3 * labels.mean() * seen)] if len(words) else words


def fit(texts: pa.Array, labels: np.ndarray) -> SentenceModel:
    """Fits word weights to document labels by gradient descent on the noisy-or."""
    vocabulary = telling_words(texts, labels)
    word, number, rows, n, n_sentences = [], [], [], 0, 0
    for h, s, r, _, _, k in sentences(texts):
        at = np.minimum(np.searchsorted(vocabulary, h), max(len(vocabulary) - 1, 0))
        known = np.flatnonzero(vocabulary[at] == h) if len(vocabulary) else np.zeros(0, np.int64)
        word.append(at[known].astype(np.int32))
        number.append((s[known] + n_sentences).astype(np.int32))
        rows.append((r + n).astype(np.int32))
        n, n_sentences = n + k, n_sentences + len(r)
    if not n_sentences:
        return SentenceModel(np.zeros(0, np.uint64), np.zeros(0), -20.0)
    word, number, rows = (np.concatenate(x) for x in (word, number, rows))
    weights, bias = np.zeros(len(vocabulary)), -6.0
    squares = np.ones(len(weights) + 1)
    for _ in range(STEPS):
        score = sigmoid(bias + np.bincount(number, weights[word], n_sentences))
        whole = np.maximum(document_scores(score, rows, n), 1e-9)
        slope = np.where(labels[rows] == 1, -(1 - whole[rows]) / whole[rows], 1.0) * score
        gradient = np.append(np.bincount(word, slope[number], len(weights)), slope.sum())
        squares += gradient**2
        pace = 1.0 / np.sqrt(squares)
        weights, bias = weights - pace[:-1] * gradient[:-1], bias - pace[-1] * gradient[-1]
        weights = np.sign(weights) * np.maximum(np.abs(weights) - pace[:-1] * WEIGHT_COST, 0)
    return SentenceModel(vocabulary, weights, float(bias))


def trained(docs: DataFrame, labels: DataFrame, usable: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> SentenceModel:
    """A model fitted on at most 4,000 labelled documents for which ``usable`` holds.

    Which ones is decided by a hash of the id.  Null labels and texts are left out.
    """
    known = labels.where(usable & F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    chosen = known.groupBy("id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("id"), "id").limit(TRAINING_TEXTS)
    chosen = stored(chosen, "toxicity_labels")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    rows = texts.join(F.broadcast(chosen), "id").select("text", "label").toArrow()
    return fit(rows["text"].combine_chunks(), rows["label"].to_numpy().astype(float))


def scored(docs: DataFrame, model: SentenceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores every row's whole text.

    Returns (id, score, offending): the chance that the text is toxic, and the
    start and end byte and the score of each sentence that is toxic by itself.  Null
    and empty texts score 0.  Every row gives a row, also repeated ones.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.append(model.weights, 0.0)
        for batch in batches:
            scores, spans = [], []
            for hashes, number, rows, start, end, n in sentences(batch.column(1)):
                each = sigmoid(model.bias + np.bincount(number, weights[model.word_index(hashes)], len(rows)))
                scores.append(document_scores(each, rows, n))
                found: list[list] = [[] for _ in range(n)]
                for i in np.flatnonzero(each >= OFFENDING_SCORE).tolist():
                    found[rows[i]].append({"start": int(start[i]), "end": int(end[i]), "score": float(each[i])})
                spans += found
            if scores:
                span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(scores)), pa.array(spans, span)], names=[id_col, "score", "offending"])

    kind = dict(docs.dtypes)[id_col]
    schema = f"`{id_col}` {kind}, score double, offending array<struct<start:int,end:int,score:double>>"
    return docs.select(id_col, text_col).mapInArrow(score_batches, schema)


def without_toxic(docs: DataFrame, model: SentenceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows that score below the limit for rejection, with all their columns.

    Rows without an id are judged by their text like all others.
    """
    scores = scored(docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text")), model, "row", "text")
    return scores.where(F.col("score") < REJECT_SCORE).select("row.*")
