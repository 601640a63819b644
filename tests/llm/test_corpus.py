"""Corpus operators against brute force, round trips and held-out accuracy, on small made-up rows."""

import base64
import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quadtrace.llm import (
    components,
    jobs, language, line_runs, near_duplicates, neighbours, repeated_bytes, shards, source_mix, template_leaks, toxicity, warc,
)

DOCS = "doc_id long, text string, source string, score double, lines string, id int"  # the last three clash with inner names


def made_up_texts(n=60):
    """Random words, with exact and edited copies and a passage that many texts share."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(2, 7))) for _ in range(400)]
    shared = " ".join(draw.choices(words, k=14))
    texts = [None, "", "  \n ", "one", "One", "two three four", shared, " ".join(draw.choices(words, k=9000))]
    while len(texts) < n:
        body = draw.choices(words, k=draw.randint(6, 120))
        texts.append(" ".join(body))
        if draw.random() < 0.4:
            texts.append(texts[-1])
        if draw.random() < 0.5:
            body[draw.randrange(len(body))] = "edited"
            texts.append("\n".join([" ".join(body), shared, " ".join(body[:3])]))
    return texts[:n]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 9 == 0 else f"s{i % 3}", 1.0, "x", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id", "s1", 1.0, "x", 7)], DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def groups_by_all_pairs(sets):
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                x, y = group[i], group[j]
                group = [min(x, y) if g in (x, y) else g for g in group]
    return group


def test_edited_copies_group_as_all_pairs_do(spark):
    """Copies of one text with so many edits that most are not linked to it, some to each other."""
    draw = random.Random(5)
    original, texts = [f"w{i}" for i in range(110)], []
    for _ in range(150):
        near = draw.choice(texts).split() if texts and draw.random() < 0.3 else original
        body = list(near)
        for _ in range(draw.randint(1, 7)):
            body[draw.randrange(len(body))] = draw.choice("xyz")
        texts.append(" ".join(body[: draw.randint(95, 110)]))
    group = groups_by_all_pairs([shingles(t) for t in texts])
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))
    assert 10 < len(set(group)) < 140


def test_near_duplicate_groups_match_all_pairs(docs, texts, empty):
    sets = [shingles(t) for t in texts]
    group = groups_by_all_pairs(sets)
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(sets[i]), g, g == i) for i, g in enumerate(group)}
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group)) + 1
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_repeated_bytes_match_a_scan_of_all_windows(docs, texts, empty):
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone, windows = [False] * len(data), [data[k : k + 50] for k in range(len(data) - 49)]
        for k, window in enumerate(windows):
            if window in seen:
                gone[k : k + 50] = [True] * 50
        seen.update(windows)
        runs = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        expected[i] = (len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g))
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_bytes.without_repeated_bytes(docs).collect()}
    assert found.pop(None)[1] == 0
    assert found == expected and any(e[1] for e in expected.values())
    assert repeated_bytes.without_repeated_bytes(empty).count() == 0


@pytest.mark.parametrize("min_lines", [1, 2, 3])
def test_line_runs_match_a_scan_of_all_runs(spark, empty, min_lines):
    draw = random.Random(min_lines)
    texts = [None, "", *("\n".join(draw.choices(["a", "b", "c", "d d", "", "e" * 5000], k=draw.randint(1, 9))) for _ in range(25))]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        lines = [(k, line) for k, line in enumerate((text or "").split("\n")) if line]
        deleted = set()
        for k in range(len(lines) - min_lines + 1):
            run = tuple(line for _, line in lines[k : k + min_lines])
            if run in seen:
                deleted |= {n for n, _ in lines[k : k + min_lines]}
            seen.add(run)
        expected[i] = text and "\n".join(line for k, line in enumerate(text.split("\n")) if k not in deleted)
    rows = spark.createDataFrame([(i, t, "s", 1.0, "x", 7) for i, t in enumerate(texts)], DOCS)
    found = line_runs.without_repeated_runs(rows, min_lines=min_lines)
    assert {r.doc_id: r.text for r in found.collect()} == expected
    assert line_runs.without_repeated_runs(empty, min_lines=min_lines).count() == 0


def test_long_lines_go_without_equal_neighbours(spark):
    long, unspaced = "one two three four five six seven eight nine ten", "春眠不覚暁処処聞啼鳥"
    texts = [f"a\n{long}\nb\nshort", f"c\n{long}\nshort\nd", long, unspaced, f"e\n{unspaced}", "short", long.removesuffix(" ten"), long.removesuffix(" ten")]
    found = line_runs.without_repeated_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    expected = [texts[0], "c\nshort\nd", "", unspaced, "e", *texts[5:]]
    assert {r.doc_id: r.text for r in found} == dict(enumerate(expected))


def test_benchmark_items_are_found_with_other_numbers_and_names(spark, empty):
    item = "A train leaves with Anna at 9 and covers 60 km in 2 hours; when does Anna meet the train that left at 9 from the coast?"
    changed = item.replace("Anna", "Boris").replace("60", "75").replace("9", "11")
    mixed_up = item.replace("Anna", "Boris", 1).replace("60", "75")
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "too short")], "item_id int, text string")
    texts = [f"Before it. {item} After it.", f"intro\n{changed}", f"intro\n{mixed_up}", item.upper(), "A train leaves with Anna at noon.", None, ""]
    rows = spark.createDataFrame([(i, t, "s", 1.0, "x", 7) for i, t in enumerate(texts)], DOCS)
    found = {(r.doc_id, r.item_id): r.changed for r in template_leaks.template_leaks(rows, benchmark).collect()}
    assert found[0, 1] is False and found[1, 1] is True and not {(2, 1), (4, 1)} & found.keys()
    assert {r.doc_id for r in template_leaks.without_leaks(rows, benchmark).collect()} >= {2, 4, 5, 6}
    assert template_leaks.template_leaks(empty, benchmark).count() == 0
    assert template_leaks.without_leaks(rows, benchmark.limit(0)).count() == len(texts)


def test_short_questions_are_found_inside_texts(spark):
    benchmark = spark.createDataFrame([(1, "How many legs does a spider have?"), (2, "(Name the largest moon of Saturn.)")], "item_id int, text string")
    texts = ["A quiz. How many legs does a spider have? Eight of them.", "Now name the largest moon of Saturn, please.", "How many legs does a beetle have?"]
    found = template_leaks.template_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.share, r.changed) for r in found} == {(0, 1, 1.0, False), (1, 2, 1.0, False)}


def test_items_full_of_numbers_and_names_are_found(spark):
    items = ["Find the mean of 4, 8, 15, 16, 23, 42, 50, 61, 72 and 88.", "Is Paris in France?", "How many legs does a spider have?"]
    texts = [f"Try this. {items[0]} Good luck.", items[0].replace("15", "17"), "Find the mean of 4, 8, 15, 16 and nothing else.", f"Tell me. {items[1]}", "Is Rome in Italy?", f"Quiz: {items[2]}"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    found = template_leaks.template_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id): (r.share, r.changed) for r in found} == {(0, 0): (1.0, False), (1, 0): (1.0, True), (3, 1): (1.0, False), (5, 2): (1.0, False)}


def test_sources_stay_within_one_block_of_their_share(spark, docs, empty):
    rows = spark.range(3000).selectExpr("id doc_id", "repeat('x', 99) text", "if(id % 3 = 0, 'a', if(id % 3 = 1, 'b', null)) source")
    mix = source_mix.mixed(rows, {"a": 5.0, "b": 3.0}, block_bytes=1000, cycle_blocks=10).select("row.source", "row.doc_id", "position").collect()
    assert len({r.doc_id for r in mix}) == len(mix) == 3000
    source = {r.position: r.source for r in mix}
    assert sorted(source) == list(range(300)) and set(Counter(r.position for r in mix).values()) == {10}
    weights, seen = {"a": 5, "b": 3, None: 0.8}, Counter()  # a source without weight gets a tenth of the others' blocks
    for position in range(175):  # then the first source runs out
        seen[source[position]] += 1
        assert all(abs(seen[s] - (position + 1) * w / 8.8) < 1 for s, w in weights.items())
    ordered = source_mix.in_mixed_order(docs)
    assert ordered.columns == docs.columns and sorted(map(str, ordered.collect())) == sorted(map(str, docs.collect()))
    assert source_mix.in_mixed_order(empty).count() == 0


@pytest.mark.parametrize("weights", [{"big": 30.0} | {f"s{i}": 1.0 for i in range(60)}, {"a": 0.5, "b": 0.499, "c": 0.001}])
def test_long_mixes_keep_the_exact_weights(weights):
    total, n = sum(weights.values()), 20_000
    blocks = {s: int(n * w / total) + 1 for s, w in weights.items()}
    runs = source_mix.schedule(blocks, source_mix.exact_weights(blocks, weights, 200))
    source = {position: s for s, _, positions in runs for position in positions}
    assert sorted(source) == list(range(sum(blocks.values()))) and Counter(source.values()) == blocks
    seen = Counter()
    for position in range(n):
        seen[source[position]] += 1
        if position % 7 == 0:
            assert all(abs(seen[s] - (position + 1) * w / total) < 1 + 1e-6 for s, w in weights.items())


def test_sources_that_run_out_leave_their_share_to_the_others():
    runs = source_mix.schedule({"a": 10, "b": 300, "c": 600}, {"a": 2, "b": 1, "c": 1})
    source = {position: s for s, _, positions in runs for position in positions}
    for end in range(20, 610):
        assert abs(sum(source[p] == "b" for p in range(end)) - (5 + (end - 20) / 2)) < 1


def test_shards_are_even_and_rebalancing_moves_little(spark, docs, empty):
    rows = spark.range(20_000).selectExpr("id doc_id", "repeat('x', int(id % 97)) text")
    placed = shards.sharded(rows, 8).collect()
    size, slots = Counter(), defaultdict(list)
    for r in placed:
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert max(size.values()) - min(size.values()) < 200 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    load = {slot: 100 for slot in range(shards.SLOTS)}
    before = shards.balanced_map(load, 8)
    after = shards.balanced_map(load, 9, before)
    moved = [s for s in before if before[s] != after[s]]
    assert len(moved) <= shards.SLOTS / 9 + 9 and {after[s] for s in moved} == {8}
    assert shards.sharded(docs, 3).count() == docs.count() and shards.sharded(empty, 3).count() == 0


def test_shards_keep_the_order_of_the_mix(spark):
    import corpus_pipeline

    rows = spark.range(3000).selectExpr("id doc_id", "repeat('x', 9999) text", "if(id % 3 = 0, 'a', 'b') source")
    mix = corpus_pipeline.mix_sources(spark, rows, "")
    order = {r.doc_id: (r.mix_position, r.mix_place) for r in mix.collect()}
    out = corpus_pipeline.assign_shards(spark, mix, "")
    assert out.columns == [*rows.columns, "shard", "slot"]
    held = defaultdict(list)
    for r in sorted(out.collect(), key=lambda r: r.slot):
        assert r.slot == len(held[r.shard])
        held[r.shard].append(order[r.doc_id])
    assert sum(map(len, held.values())) == 3000 and all(places == sorted(places) for places in held.values())


def test_archives_read_back_as_written(spark, tmp_path):
    pages = ["<p>é</p>", None, "", "same", "same", "x" * 3_000_000, "a\r\n\r\nb"]
    rows = spark.createDataFrame([(i, None if i == 3 else f"http://a/{i}", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    found = {r.page_id: r for r in warc.archived(rows, "2026-01-01T00:00:00Z", f"{tmp_path}/warc").collect()}
    for i, page in enumerate(pages):
        data = (page or "").encode()
        original = max(k for k, p in enumerate(pages) if (p or "") == (page or ""))
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (found[i].record_type, found[i].refers_to) == (("response", None) if original == i else ("revisit", original))
        assert found[i].payload is None if original != i else bytes(found[i].payload) == data
    assert warc.archived(rows.limit(0), "2026-01-01T00:00:00Z").count() == 0


def test_toxic_sentences_are_learned_from_document_labels(spark, empty):
    draw = random.Random(1)
    calm = ["tree", "river", "walks", "slowly", "green", "under", "bridge", "stone"]
    rows = []
    for i in range(600):
        sentences = [" ".join(draw.choices(calm, k=6)) for _ in range(5)]
        if i % 4 == 0:  # made-up insults stand in for toxic words
            sentences[2] += draw.choice([" grumbold", " snarfling"])
        rows.append((i, ". ".join(sentences), "s", 1.0, "x", 7))
    docs = spark.createDataFrame([*rows, (600, None, "s", 1.0, "x", 7), (601, "", "s", 1.0, "x", 7)], DOCS)
    labels = docs.selectExpr("doc_id", "int(doc_id % 4 = 0) toxic")
    model = toxicity.trained(docs, labels, F.col("doc_id") < 300)
    found = toxicity.scored(docs, model).where("doc_id >= 300").collect()
    assert {r.doc_id for r in found if r.score >= toxicity.REJECT_SCORE} == {i for i in range(300, 600) if i % 4 == 0}
    worst = next(r for r in found if r.doc_id == 400).offending
    assert len(worst) == 1 and rows[400][1].encode()[worst[0].start : worst[0].end].decode().split()[-1] in ("grumbold", "snarfling")
    assert toxicity.without_toxic(docs, model).columns == docs.columns
    assert toxicity.scored(empty, toxicity.trained(empty, labels.limit(0), F.lit(True))).count() == 0


def test_language_of_held_out_texts(spark, small_folder, empty):
    found = jobs.document_languages(spark, small_folder).where("held_out").join(jobs.table(spark, small_folder, "documents"), "doc_id")
    pairs = [(r.lang, r.lang_pred) for r in found.where("lang is not null and length(text) > 100").collect()]
    assert sum(a == b for a, b in pairs) >= 0.9 * len(pairs)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !")], "doc_id long, text string")
    model = language.fit(["the cat and the dog", "der Hund und die Katze"], ["en", "de"])
    assert {(r.lang_pred, r.score) for r in language.identified(odd, model).collect()} == {("und", 0.0)}
    none = language.trained(empty.withColumn("lang", F.lit("en")), F.lit(True))
    assert none is None and language.identified(odd, none).count() == 3


def test_neighbour_recall_and_ties(spark):
    x = np.random.default_rng(2).standard_normal((1500, 16)).astype(np.float32)
    x[100:130] = x[0]  # copies
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [1.0, None])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for r in sorted(neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0).collect(), key=lambda r: r["rank"]):
        found[r.query_id].append(r.vec_id)
    u = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        near = [int(i) for i in np.lexsort((np.arange(1500), -np.round(u @ u[q], 9))) if i != q][:5]
        hits += len(set(near) & set(found[q]))
    assert set(found) == set(range(0, 1500, 50)) and hits >= 0.9 * 150
    assert found[0] == [100, 101, 102, 103, 104] and found[100] == [0, 101, 102, 103, 104]


def test_pipeline_keeps_clean_documents_once(spark, small_folder):
    import corpus_pipeline

    out = corpus_pipeline.run(spark, small_folder)
    documents = jobs.table(spark, small_folder, "documents")
    ids = [r.doc_id for r in out.select("doc_id").collect()]
    assert out.columns == [*documents.columns, "shard", "slot"] and 0.7 * documents.count() < len(ids) == len(set(ids))
    assert os.path.isdir(small_folder)


def test_a_chain_of_two_hundred_revisions_is_one_component(spark):
    links = spark.range(1, 200).select((F.col("id") + 1).alias("a"), F.col("id").alias("b"))
    islands = spark.createDataFrame([(900, 1000), (1000, 901), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in components.connected_components(links.union(islands)).collect()}
    assert got == {**{i: 1 for i in range(1, 201)}, 900: 900, 901: 900, 1000: 900}


def test_components_equal_a_search_over_random_links(spark):
    rng = random.Random(8)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    near = {}
    for a, b in links:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    expected = {}
    for node in sorted(near):
        todo = [node] if node not in expected else []
        while todo:
            x = todo.pop()
            if x not in expected:
                expected[x] = node
                todo += near[x]
    got = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in got.collect()} == expected


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_few_vectors_all_find_each_other(spark, adaptive):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        for n in (1, 2, 6):
            rows = [(i, [float(i + 1), 1.0, float(-i)]) for i in range(n)]
            found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") == 0).collect()
            assert len(found) == min(n - 1, 5)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def test_addresses_with_line_breaks_survive_archiving(spark, tmp_path):
    """Addresses made up for the test; a header line can hold neither of the first two."""
    urls = ["http://a/\r\nWARC-Type: x", "http://b/\n\r\n\r\nc", "http://c/%0A?d: e", "", None]
    pages = spark.createDataFrame([(i, u, "<p>") for i, u in enumerate(urls)], "page_id long, url string, html string")
    got = {r.page_id: r.url for r in warc.archived(pages, "2026-05-04T00:00:00Z", str(tmp_path)).collect()}
    assert got == {i: u or "" for i, u in enumerate(urls)}
