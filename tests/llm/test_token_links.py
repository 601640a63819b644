import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quadtrace.llm import token_links as tl

FOLDER = os.environ["TOKENIZER_DIR"]
A_FILE, B_FILE = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
# Made up for the test: text that either tokenizer might change, and special tokens as plain text.
ODD = [None, "", " ", "a", "The end.", "The end.", "two  blanks ", "\n\ttabs\r\n", "a▁b", "ﬁ ½ Å", "<|endoftext|> <s>", "日本語 und Äpfel 🙂", "x\x00y", "word " * 3000, "w" * 5000, " " * 1_000_000, " \n" * 500_000]


def by_hand(texts):
    import sentencepiece
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(A_FILE), sentencepiece.SentencePieceProcessor(model_file=B_FILE)
    a.encode_special_tokens = True
    letters = tl.byte_letters()
    all_links, out = [], []
    for text in texts:
        xs = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ys = b.encode(text) if text else []
        x_bytes = [bytes(letters[c] for c in a.id_to_token(i)) for i in xs]
        y_bytes = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ys, b.id_to_piece(ys))]
        if not text or b"".join(x_bytes) != (" " + text).encode() or b"".join(y_bytes) != (" " + text).encode():
            all_links.append([])
            out.append((0, 0, 0, ""))
            continue
        ends = [[sum(map(len, t[: i + 1])) for i in range(len(t))] if len(t) < 400 else np.cumsum([len(w) for w in t]).tolist() for t in (x_bytes, y_bytes)]
        at = {e: i for i, e in enumerate(ends[1])}
        links = [(i, at[e]) for i, e in enumerate(ends[0]) if e in at]
        groups, i0, j0 = [], 0, 0
        for i, j in links:
            groups.append(",".join(map(str, xs[i0 : i + 1])) + "|" + ",".join(map(str, ys[j0 : j + 1])))
            i0, j0 = i + 1, j + 1
        all_links.append([(ys[j], xs[i]) for i, j in links])
        out.append((len(xs), len(ys), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest()))
    count = Counter(p for links in all_links for p in links)
    best = {}
    for (y, _), n in count.items():
        best[y] = max(best.get(y, 0), n)
    return [(*o[:3], sum(count[p] == best[p[0]] for p in ps), sum(count[p] for p in ps), o[3]) for o, ps in zip(out, all_links)], count


@pytest.mark.parametrize("small", [False, True])
def test_equals_a_plain_alignment(spark, odd_folder, monkeypatch, small):
    """Once as in production and once with tiny runs, blocks and slices."""
    if small:
        for name, value in [("FLUSH_LINKS", 500), ("BLOCK_RECORDS", 7), ("SLICE_RECORDS", 900)]:
            monkeypatch.setattr(tl, name, value)
    texts = ODD + [r.text for r in spark.read.parquet(f"{odd_folder}/documents.parquet").orderBy("doc_id").limit(150).collect()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumns({"key": F.lit(1), "n_a": F.lit("x"), "bucket": F.lit(2)})
    found, pairs = tl.aligned(docs, A_FILE, B_FILE, keep_groups=True)
    rows = found.orderBy("row.doc_id").collect()
    expected, count = by_hand(texts)
    for text, r, e in zip(texts, rows, expected):
        assert (r.n_a, r.n_b, r.n_groups, r.n_best, r.count_sum, r.groups_sha256) == e, text
        assert r.groups is None if r.n_a == 0 else hashlib.sha256(r.groups.encode()).hexdigest() == r.groups_sha256
    assert len(rows) == len(texts)
    assert {(r.b_id, r.a_id): r.links for r in pairs.collect()} == count


def test_merging_runs_counts_every_record(monkeypatch):
    monkeypatch.setattr(tl, "BLOCK_RECORDS", 5)
    rng = np.random.default_rng(1)
    links = [np.sort(rng.integers(0, 40, n)).astype(np.int64) for n in (1, 3, 50, 200)]
    runs = [tl.packed(p, np.zeros(len(p)), np.full(len(p), 2)) for p in links]
    parts = list(tl.merged_counts(runs))
    pairs = np.concatenate([p for p, _ in parts])
    assert (np.diff(pairs) > 0).all()
    assert dict(zip(pairs.tolist(), np.concatenate([c for _, c in parts]).tolist())) == {k: 2 * n for k, n in Counter(np.concatenate(links).tolist()).items()}


def test_no_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id int, text string")
    assert tl.aligned(docs.limit(0), A_FILE, B_FILE)[0].isEmpty()
    found, pairs = tl.aligned(docs, A_FILE, B_FILE)
    assert [tuple(r)[1:] for r in found.collect()] == [(0, 0, 0, 0, 0, None, "")] * 2 and pairs.isEmpty()
