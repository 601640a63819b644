"""Removes runs of lines that already occurred, by a suffix array over line ids.

Each document is a sequence of line ids.  Suffixes are ranked by their first
line, then by prefix doubling: the rank of a suffix and the rank of the suffix
k lines further on give its rank by 2k lines.  Suffixes with equal ranks form
an interval of the suffix array whose common prefix has at least that many
lines.  The first suffix of each interval stays and its prefix is deleted in
all others, so a repeated run of any length goes as a whole.  A single line that
holds a whole passage is a run of its own.

Suffixes whose prefix occurs once drop out after each step, so later steps only
handle repeated lines.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadtrace.llm.tables import stored

MIN_LINES = 2
# The start of a line of ten words or more; a letter of a script without spaces counts as a word.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
PASSAGE = rf"^\s*+(?:(?:[{UNSPACED}]|[^\s{UNSPACED}]++)\s*+){{10}}"


def ranked(keys: DataFrame, *columns: str) -> DataFrame:
    """Adds ``rank``, the place of each row in the order of ``columns``, whose values are distinct.

    Rows are dealt to partitions by range; a row's rank is its place in its
    partition plus the rows of the partitions before, of which there are few.
    """
    n = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = stored(keys.repartitionByRange(n, *columns).withColumn("part", F.spark_partition_id()), "ranges")
    sizes = parts.groupBy("part").agg(F.count("*").alias("size"))
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    within = F.row_number().over(Window.partitionBy("part").orderBy(*columns))
    return parts.withColumn("within", within).join(before, "part").withColumn("rank", F.col("before") + F.col("within")).drop("part", "before", "within")


def later_copies(suffixes: DataFrame) -> DataFrame:
    """All suffixes but the first of each rank."""
    first = suffixes.groupBy("rank").agg(F.min(F.struct("doc", "at")).alias("first"))
    return suffixes.join(first, "rank").where(F.struct("doc", "at") != F.col("first"))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_lines: int = MIN_LINES) -> DataFrame:
    """The lines to delete, as (id, ``lines``: their numbers from 0), one row per document that has any.

    A line is deleted when it lies in a run of at least ``min_lines`` lines that
    also starts earlier: in a document with a smaller id or further up in the
    same one.  A line of ten or more words is deleted wherever it occurred earlier,
    whatever its neighbours.  Blank lines are skipped: they neither count nor part a run, and are never deleted.
    Null and empty texts, and rows without an id, have no lines.
    """
    passage = PASSAGE.replace("\\", "\\\\")
    lines = F.expr(
        f"""filter(transform(split(`{text_col}`, '\\n'), (l, i) -> named_struct(
            'line', i, 'id', xxhash64(l), 'passage', l rlike '{passage}', 'blank', trim(l) = '')), l -> not l.blank)"""
    )
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc"), F.posexplode(lines).alias("at", "l"))
    lines = stored(rows.select("doc", "at", "l.line", "l.passage", F.col("l.id").alias("a")), "line_ids")
    suffixes, keys, done = lines.drop("line"), ["a"], 1
    while True:
        repeated = suffixes.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1").drop("n")
        suffixes = stored(suffixes.join(ranked(repeated, *keys), keys).select("doc", "at", "passage", "rank"), "suffix_ranks")
        if done == 1:
            passages = later_copies(suffixes.where("passage")).select("doc", "at")
        if done >= min_lines:
            break
        step = min(done, min_lines - done)
        further = suffixes.select("doc", (F.col("at") - step).alias("at"), F.col("rank").alias("b"))
        suffixes = suffixes.withColumnRenamed("rank", "a").join(further, ["doc", "at"])
        keys, done = ["a", "b"], done + step

    copies = later_copies(suffixes)
    covered = copies.select("doc", F.explode(F.sequence("at", F.col("at") + min_lines - 1)).alias("at")).union(passages).distinct()
    deleted = covered.join(lines.select("doc", "at", "line"), ["doc", "at"])
    return deleted.groupBy(F.col("doc").alias(id_col)).agg(F.array_sort(F.collect_set("line")).alias("lines"))


def without_repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_lines: int = MIN_LINES) -> DataFrame:
    """Every row with its remaining text and ``deleted_lines``, the numbers of the lines that went.

    Other columns stay as they are.  Rows that repeat an id lose the same lines.
    """
    deleted = stored(repeated_lines(docs, id_col, text_col, min_lines), "deleted_lines").withColumnRenamed("lines", "deleted_lines")
    rest = F.expr(f"array_join(filter(split(`{text_col}`, '\\n'), (l, i) -> not array_contains(deleted_lines, i)), '\\n')")
    rows = docs.drop("deleted_lines").join(deleted.hint("merge"), id_col, "left")  # both sides grow with the corpus
    return rows.withColumn(text_col, F.when(F.col("deleted_lines").isNull(), F.col(text_col)).otherwise(rest))
