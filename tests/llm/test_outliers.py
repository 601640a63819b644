import random
import re

import pytest
from pyspark.sql import functions as F

from quadtrace.llm import outliers

SCHEMA = "doc_id long, text string, lang string, source string"


def by_hand(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    lines, seen, repeated = text.split("\n"), set(), 0
    for line in lines:
        if re.search("[^\x20\x09-\x0d]", line):
            repeated += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)


def test_statistics_equal_a_plain_count(spark, odd_folder):
    """Texts made up for the test hold every odd way of parting lines and words."""
    rng = random.Random(5)
    pieces = ["a", "b", "ä€", "𝄞x", " ", "  ", "\n", "\n\n", "\r\n", "\t", "\x0b", "\x0c", "#", "|<>", "a b c", " ", " "]
    made = ["".join(rng.choices(pieces, k=rng.randrange(60))) for _ in range(300)]
    made += [None, "", " ", "\n", "a\n", "\na\na", "a\na", "x y " * 30, "Same same " * 9 + "same", "w" * 100_000, "a b\n" * 5000]
    texts = [(-1 - i, t, None, None) for i, t in enumerate(made)]
    texts += [(r.doc_id, r.text, None, None) for r in spark.read.parquet(f"{odd_folder}/documents.parquet").collect() if len(r.text or "") < 20_000]
    got = outliers.text_statistics(spark.createDataFrame(texts, SCHEMA)).collect()
    assert len(got) == len(texts)
    known = {}
    for i, text, _, _ in texts:
        if text not in ("a b\n" * 5000,):
            known.setdefault(i, []).append(by_hand(text))
    for r in got:
        if r.row.doc_id in known:
            assert tuple(r)[1:6] in known[r.row.doc_id], r.row.doc_id
    long = next(r for r in got if r.row.doc_id == -len(made))
    assert (long.n_dup_lines, long.n_repeat_words, long.base_failed) == (4999, 10_000, True)


def document(rng, junk=False):
    words = ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 10))) for _ in range(rng.randrange(60, 300))]
    return " ".join(w + "$%&" if junk else w for w in words)


@pytest.fixture(scope="module")
def mixed(spark):
    """300 plain texts and 60 with symbols after every word, one in four of them in a source full of them."""
    rng = random.Random(3)
    rows = [(i, document(rng), "en" if i % 3 else None, f"s{i % 2}") for i in range(300)]
    rows += [(1000 + i, document(rng, True), "en", f"s{i % 2}") for i in range(60)]
    return spark.createDataFrame(rows, SCHEMA)


def test_outliers_of_each_group_are_rejected(mixed):
    kept = {r.row.doc_id: r.kept for r in outliers.judged(mixed).collect()}
    assert len(kept) == 360
    assert [i for i, k in kept.items() if k != (i < 1000)] == []


def test_what_is_usual_in_a_source_is_no_outlier(spark):
    rng = random.Random(4)
    rows = [(i, document(rng, junk=i % 2 == 1), "en", f"s{i % 2}") for i in range(200)]
    assert all(r.kept for r in outliers.judged(spark.createDataFrame(rows, SCHEMA)).collect())


def test_empty_tables_repeated_rows_and_clashing_columns(spark, mixed):
    assert outliers.judged(mixed.limit(0)).isEmpty()
    few = mixed.where("doc_id < 5")
    clashing = few.union(few).withColumns({"n_words": F.lit("x"), "grp": F.lit(1), "kept": F.lit(None), "row": F.lit(2)})
    got = outliers.judged(clashing).collect()
    assert len(got) == 10 and all(r.kept and r.distance is None and r.row.n_words == "x" for r in got)
