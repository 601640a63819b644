"""Finds benchmark items in documents, also when their numbers, names or units were changed.

Texts are reduced to templates: numbers, units after a number, and capitalised
words inside a sentence become typed slots, and case and punctuation go.
Windows of eight template words are matched by hash.  For each document and
item that share enough windows, the values in the slots are compared: a
re-parameterised item replaces equal values by equal values throughout, while a
chance match of two templates does not.  Short items, and those made up mostly of
slots, are also sought by their words as they are.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadtrace.llm.tables import stored
from quadtrace.sinks.sizing import broadcast_if_small

WINDOW = 8
MIN_LITERALS = 4  # words of a window that are not slots
MIN_SHARE = 0.5  # of an item's windows
MAX_BROADCAST_ROWS = 1_000_000  # windows of fixed width: at most some 40 MB
# A capitalised word inside a sentence, or a separator inside a number; both become a word that starts with a digit.
NAME = r"(?<=[\p{Ll}\p{N},;:]\s)\p{Lu}\p{Ll}+(?!\p{L})"
INNER_MARK = r"(?<=\p{N})[.,](?=\p{N})"
SEPARATORS = r"[\s\p{Punct}]+"
UNITS = (
    "percent mm cm m km mg g kg t ml l s min h hour hours minute minutes second seconds day days week weeks month months year years "
    "mile miles foot feet inch inches pound pounds ounce ounces dollar dollars euro euros cent cents kmh mph w kw v a hz c f"
).split()
SLOTS = {"number": -1, "name": -2, "unit": -3}


def raw_words(text: Column) -> Column:
    """The words of a text without case and punctuation."""
    return F.array_remove(F.split(F.lower(F.regexp_replace(text, INNER_MARK, "")), SEPARATORS), "")


def with_template(rows: DataFrame) -> DataFrame:
    """Adds ``template``: for each word of ``text`` its hash, or the number of its slot type."""
    marked = F.regexp_replace("text", f"{NAME}|{INNER_MARK}", "0n")
    units = ", ".join(f"'{unit}'" for unit in UNITS)
    # The word list is bound to a lambda variable, so that it is split once and not for every word.
    template = F.expr(
        f"""transform(array(array_remove(split(lower(marked), '{SEPARATORS}'), '')), words -> transform(words, (w, i) -> case
            when w < ':' then if(w = '0n', {SLOTS["name"]}L, {SLOTS["number"]}L)
            when i > 0 and get(words, i - 1) < ':' and w in ({units}) then {SLOTS["unit"]}L
            else xxhash64(w) end))[0]""".replace("\\", "\\\\")
    )
    return rows.withColumn("marked", marked).withColumn("template", template).drop("marked")


def with_words(rows: DataFrame) -> DataFrame:
    """Adds ``template`` without slots: the hash of each word of ``text``."""
    return rows.withColumn("template", F.transform(raw_words(F.col("text")), lambda w: F.xxhash64(w)))


def windows(rows: DataFrame, width: int) -> DataFrame:
    """(id, at, window) for every run of ``width`` template words; the last, incomplete ones are null.

    Runs are put together from runs of half their length.
    """
    done, runs = 1, "template"
    while done < width:
        step = min(done, width - done)
        runs = f"transform(array({runs}), r -> zip_with(r, slice(r, {step + 1}, size(r)), (a, b) -> shiftleft(a, {step}) ^ b))[0]"
        done += step
    return rows.select("id", F.posexplode(F.expr(runs)).alias("at", "window"))


def template_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """Documents that hold a benchmark item, one row per document and item.

    Returns (doc id, item id, ``share`` of the item's windows found, ``changed``:
    whether slot values differ from the item's).  A match counts when half of
    the item's windows are found and its slots are replaced consistently.
    Only windows with four or more literal words are searched; the others count where
    they fit beside one that was found.  Items of fewer than eight words are matched whole,
    and those of fewer than four words are left out.  Null and empty texts hold nothing and match nothing; rows without an id are
    left out; repeated rows give one result.
    """
    items = benchmark.select(F.col(item_col).alias("id"), F.col(item_text_col).alias("text")).dropna().dropDuplicates(["id"])
    width = F.least(F.size("template"), F.lit(WINDOW))
    starts = "sequence(0, size(template) - width)"
    literals = f"size(filter(slice(template, a + 1, width), w -> w not in (-1, -2, -3))) >= {MIN_LITERALS}"
    sizes = {"n": F.expr("size(template) - width + 1"), "searched": F.expr(f"size(filter({starts}, a -> {literals}))")}
    items = with_template(items).withColumn("width", width).where(F.col("width") >= MIN_LITERALS).withColumns(sizes)
    few = (F.size("template") <= WINDOW) | (2 * F.col("searched") < F.col("n"))
    forms = items.where("searched > 0").withColumn("exact", F.lit(False)).unionByName(
        with_words(items.where(few)).withColumn("searched", F.col("n")).withColumn("exact", F.lit(True))
    )
    forms = forms.select(F.struct("id", "exact").alias("id"), "template", raw_words(F.col("text")).alias("raw"), "width", "n", "searched")
    items = stored(forms, "benchmark_items")
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna()
    templates = with_template(docs)

    hits = None
    for exact, width in sorted(items.select("id.exact", "width").distinct().collect()):  # at most five widths of each form
        literal = F.expr(f"window is not null and size(filter(slice(template, at + 1, {width}), w -> w not in (-1, -2, -3))) >= {MIN_LITERALS}")
        sought = windows(items.where((F.col("width") == width) & (F.col("id.exact") == exact)), width).join(items.select("id", "template"), "id").where(literal)
        sought = stored(sought.select("window", F.col("id").alias("item"), F.col("at").alias("item_at")), "benchmark_windows")
        found = windows(with_words(docs) if exact else templates, width).join(broadcast_if_small(sought, MAX_BROADCAST_ROWS), "window").select("id", "item", "item_at", "at")
        hits = found if hits is None else hits.union(found)
    if hits is None:
        return docs.join(items.select(F.col("id.id").alias("item")).limit(0)).select(
            F.col("id").alias(id_col), F.col("item").alias(item_col), F.lit(0.0).alias("share"), F.lit(False).alias("changed")
        )

    # Windows at the same distance belong to one copy of the item.
    copies = hits.groupBy("id", "item", (F.col("at") - F.col("item_at")).alias("distance")).agg(F.collect_set("item_at").alias("at"))
    pairs = copies.groupBy("id", "item").agg(F.collect_list(F.struct("distance", "at")).alias("copies"))
    pairs = pairs.join(items.withColumnRenamed("id", "item"), "item")
    possible = F.expr("size(array_distinct(flatten(copies.at))) + n - searched")
    pairs = stored(pairs.where(possible >= MIN_SHARE * F.col("n")), "leak_candidates")

    # Every copy is compared in full, with the windows that were not searched; the longest one gives the values.
    texts = with_template(docs.join(pairs.select("id").distinct(), "id", "left_semi"))
    texts = texts.select("id", raw_words(F.col("text")).alias("doc_raw"), F.col("template").alias("doc_template"))
    pairs = pairs.join(texts, "id").withColumn("doc_words", F.expr("if(item.exact, transform(doc_raw, w -> xxhash64(w)), doc_template)"))
    equal = "a + c.distance >= 0 and slice(template, a + 1, width) = slice(doc_words, greatest(1, a + c.distance + 1), width)"
    pairs = pairs.withColumn("copies", F.expr(f"transform(copies, c -> struct(c.distance as distance, filter({starts}, a -> {equal}) as at))"))
    pairs = pairs.withColumn("share", F.expr("size(array_distinct(flatten(copies.at))) / n")).where(F.col("share") >= MIN_SHARE)
    pairs = pairs.withColumn("copy", F.expr("array_max(transform(copies, c -> struct(size(c.at) as n, c.distance as distance, c.at as at)))"))
    slots = F.expr(
        """filter(array_distinct(flatten(transform(copy.at, a -> sequence(a, a + width - 1)))), x -> template[x] in (-1, -2, -3))"""
    )
    values = pairs.withColumn("slots", slots)
    values = values.withColumn("values", F.expr("array_distinct(transform(slots, x -> struct(raw[x] as item, get(doc_raw, x + int(copy.distance)) as doc)))"))
    consistent = F.expr("size(array_distinct(transform(values, v -> v.item))) = size(values)")
    same = F.expr("not exists(values, v -> not v.item <=> v.doc)")
    best = values.where(consistent).groupBy("id", F.col("item.id").alias("item")).agg(F.max(F.struct("share", same.alias("same"))).alias("best"))
    return best.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "best.share", (~F.col("best.same")).alias("changed"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, with all their columns; rows without an id stay."""
    leaks = template_leaks(docs, benchmark, id_col, text_col)
    return docs.join(leaks.select(id_col).distinct(), id_col, "left_anti")
