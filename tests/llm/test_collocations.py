import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quadtrace.llm import collocations

SCHEMA = "doc_id long, text string, lang string"


def by_hand(rows, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for n in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        known = {p: a for p, a in f.items() if len(p) > 1 and a >= 10}
        around = Counter()
        for p, a in known.items():
            if len(p) == 3:
                for part in (p[:2], p[1:]):
                    around[part] = max(around[part], a)
        found = []
        for p, a in known.items():
            if len(p) == 3 or 100 * around[p] < 50 * a:
                cuts = [(1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def test_equals_a_plain_count_of_all_phrases(spark, odd_folder):
    rows = [(r.text, r.lang) for r in spark.read.parquet(f"{odd_folder}/documents.parquet").collect()]
    docs = spark.createDataFrame([(i, t, g) for i, (t, g) in enumerate(rows)], SCHEMA)
    assert sorted(map(tuple, collocations.collocations(docs).collect())) == by_hand(rows, 2000)


@pytest.mark.parametrize("top", [1, 5, 40])
def test_growth_in_several_rounds_finds_the_same(spark, top):
    """Texts made up for the test, full of triples that make their pairs drop out."""
    rng = random.Random(top)
    fixed = [[f"p{i}", f"q{i}", f"r{i}"] for i in range(60)]
    rows = []
    for i in range(400):
        words = []
        for _ in range(30):
            words += rng.choice(fixed) if rng.random() < 0.6 else [rng.choice("Aa bb cc dd, ee. ff".split())]
        rows.append((" ".join(words), rng.choice(["en", "en", "en", None, "x-long-language-name"])))
    docs = spark.createDataFrame([(i, t, g) for i, (t, g) in enumerate(rows)], SCHEMA)
    assert sorted(map(tuple, collocations.collocations(docs, top=top).collect())) == by_hand(rows, top)


def test_empty_and_null_texts_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", "en"), (3, " .\n", "en"), (4, "a b " * 12, "en"), (4, "a b " * 12, "en")], SCHEMA)
    assert collocations.collocations(docs.limit(0)).isEmpty()
    got = collocations.collocations(docs.withColumns({"w1": F.lit(1), "key": F.lit(2), "n": F.lit("x")})).collect()
    assert sorted(map(tuple, got)) == by_hand([(r.text, r.lang) for r in docs.collect()], 2000)


def test_words_are_hashed_in_small_slices():
    texts = pa.array(["a b c " * 10_000] * 40)
    batch = pa.RecordBatch.from_arrays([pa.array(["en"] * 40), texts], names=["lang", "text"])
    sizes = [len(t.data) for t in collocations._texts(batch, np.zeros(40, int))]
    assert sum(sizes) == 40 * 60_000 and max(sizes) <= 1 << 19
