"""Removal of repeated runs of lines.

A run of lines with MIN_WORDS words or more that occurred earlier, in an
earlier document or further up in the same one, is deleted; its first
occurrence stays. Shorter repeats, such as a common greeting, stay.

Every shortest run of lines that reaches MIN_WORDS words is a window, and the
smallest line hash in it is its fingerprint. Windows with equal lines have
equal fingerprints, and neighbouring windows mostly share theirs, so the few
distinct fingerprints tell where repeats can be at all. Only windows whose
fingerprint occurs at two positions are joined by the hash of all their lines
with the first position of such a window. A longer match shows as one repeated
window after the other. Its last lines may be too short to complete a window of
their own, so each window is also compared with the lines after it added one by
one, up to where the next window takes over. Together these cover every line of
every repeated run.

Everything is a DataFrame expression. Lines are compared whole, apart from
white space at their ends; lines without a word never count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.columns import pack, unpack
from tidemark.session import materialize
from tidemark.tables import table_path

MIN_WORDS = 50

_SPACE = r"[\x20\x09-\x0D]+"


def _line_rows(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row for each line with a word: its document (id and hash of the
    text), number, hash, words, and the words before it."""
    trimmed = F.transform(F.split(text_col, "\n"), lambda line: F.trim(F.regexp_replace(line, _SPACE, " ")))
    lines = df.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.posexplode(trimmed).alias("line", "content")
    ).where("content <> ''")
    lines = lines.select(
        "id", "text_hash", "line", F.xxhash64("content").alias("hash"),
        (F.length("content") - F.length(F.replace("content", F.lit(" "), F.lit(""))) + 1).alias("words"),
    )
    # rows that repeat both id and text are one document
    lines = lines.repartition("id", "text_hash").dropDuplicates(["id", "text_hash", "line"])
    before = Window.partitionBy("id", "text_hash").orderBy("line")
    return lines.withColumn("offset", F.sum("words").over(before) - F.col("words"))


def _windows(lines: DataFrame, min_words: int) -> DataFrame:
    """The window that begins at each line: last line, fingerprint with its
    position, a hash of all lines, and the ``tail``: the lines after it that
    end before the next line's window does (null if there are none)."""
    span = Window.partitionBy("id", "text_hash").orderBy("offset").rangeBetween(0, min_words - 1)
    after = Window.partitionBy("id", "text_hash").orderBy(F.col("offset") + F.col("words")).rangeBetween(1, min_words - 1)
    found = lines.select(
        "id", "text_hash", "line",
        F.max(F.struct("line", (F.col("offset") + F.col("words")).alias("reach"))).over(span).alias("last"),
        F.min(F.struct("hash", "line")).over(span).alias("mark"),
        F.xxhash64(F.collect_list("hash").over(span)).alias("content"),
        F.collect_list(F.struct("line", "hash")).over(after).alias("after"),
        "offset",
    )
    reached = F.col("last.reach") - F.col("offset") >= min_words
    tail = F.filter("after", lambda x: x["line"] > F.col("last.line"))
    return found.where(reached).withColumn("tail", F.when(F.size(tail) > 0, tail)).select(
        "id", "text_hash", "line", F.col("last.line").alias("last"), F.col("mark.hash").alias("mark"), F.col("mark.line").alias("mark_line"), "content", "tail",
    )


def _with_longer_runs(windows: DataFrame) -> DataFrame:
    """Each window, and the window with one, two and more lines of its tail."""
    tail = F.coalesce("tail", F.array().cast(windows.schema["tail"].dataType))
    longer = F.transform(tail, lambda x, i: F.struct(
        x["line"].alias("last"), F.xxhash64("content", F.slice(tail["hash"], 1, i + 1)).alias("content")))
    runs = F.concat(F.array(F.struct("last", "content")), longer)
    return windows.select("id", "text_hash", "line", "mark", F.explode(runs).alias("run")).select("id", "text_hash", "line", "mark", "run.last", "run.content")


def repeated_runs(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Runs that repeat an earlier one: ``id``, ``text_hash``, and the first
    and last line (from 0). Order is by id, then text hash, then line."""
    windows = materialize(_windows(_line_rows(df, id_col, text_col), min_words))
    marks = windows.select("id", "text_hash", "mark", "mark_line").distinct()
    shared = marks.groupBy("mark").count().where("count > 1").select("mark")
    likely = _with_longer_runs(windows.join(shared, "mark", "left_semi"))
    place = F.struct("id", "text_hash", "line")
    first = likely.groupBy("mark", "content").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1")
    return likely.join(first, ["mark", "content"]).where(place > F.col("first")).select("id", "text_hash", "line", "last")


def drop_repeated_lines(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Delete repeated runs from the texts.

    Returns all columns of ``df`` with the shorter texts, and ``removed_lines``
    (replaced if there is such a column) with the number of deleted lines. A
    copy of an earlier text becomes empty, and a null stays null. Rows that
    repeat both id and text are one document and come out alike; null ids come
    first in the order.
    """
    runs = repeated_runs(df, id_col, text_col, min_words)
    gone = runs.groupBy("id", "text_hash").agg(F.collect_set(F.struct("line", "last")).alias("runs"))
    docs = pack(df, row_id=F.col(id_col), row_hash=F.xxhash64(text_col))
    joined = docs.join(gone, F.col("row_id").eqNullSafe(F.col("id")) & (F.col("row_hash") == F.col("text_hash")), "left")
    numbers = F.array_distinct(F.flatten(F.transform("runs", lambda r: F.sequence(r["line"], r["last"]))))
    text = F.col("row").getField(text_col)
    lines = F.split(text, "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone"))
    kept = F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")
    return unpack(
        joined.select("row", numbers.alias("gone")), df.columns,
        **{text_col: F.when(F.col("gone").isNull(), text).otherwise(kept), "removed_lines": F.coalesce(F.size("gone"), F.lit(0))},
    )


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that occurred before."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return drop_repeated_lines(docs.select("doc_id", "text"))
