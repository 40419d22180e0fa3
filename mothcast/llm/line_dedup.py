"""Removal of passages that repeat across or within documents, by winnowing over line hashes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mothcast.llm.texts import row_key, word_array

#: Words of the shortest run of lines that counts as a repeated passage.
MIN_WORDS = 50


def hashed_lines(documents: DataFrame) -> DataFrame:
    """row_key, doc_id, line (number from 0), words and hash of each line that is not blank.

    Words are runs without ASCII white space. Rows that are equal in doc_id and text give their lines once.
    """
    split = documents.select(row_key("doc_id", "text").alias("row_key"), "doc_id", F.split("text", "\n").alias("lines"))
    line = F.get("lines", F.col("line"))
    each = (split.withColumn("line", F.explode(F.sequence(F.lit(0), F.size("lines") - 1)))
            .select("row_key", "doc_id", "line", line.alias("content")).where(F.length(F.btrim("content", F.lit(" \t\r\v\f"))) > 0))
    words = F.size(word_array(F.col("content")))
    return (each.select("row_key", "doc_id", "line", words.cast("long").alias("words"), F.xxhash64("content").alias("hash"))
            .repartition("row_key").dropDuplicates(["row_key", "line"]))


def runs_of_lines(lines: DataFrame, min_words: int) -> DataFrame:
    """The shortest runs of lines with ``min_words`` words from each line on, and up to each line.

    row_key, doc_id, first and last line, content (a hash of the run's lines), and the winnowed fingerprint of the run:
    pick, its smallest line hash, and pick_line.
    """
    document = Window.partitionBy("row_key")
    placed = (lines.withColumn("end", F.sum("words").over(document.orderBy("line").rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("start", F.col("end") - F.col("words")))
    part = F.struct("hash", "line", "start", "end")
    onward = F.collect_list(part).over(document.orderBy("start").rangeBetween(0, min_words - 1))
    back = F.collect_list(part).over(document.orderBy("end").rangeBetween(1 - min_words, 0))
    runs = placed.select("row_key", "doc_id", onward.alias("onward"), back.alias("back"))
    runs = runs.select("row_key", "doc_id", F.explode(F.array("onward", "back")).alias("run"))
    first, last, low = F.get("run", F.lit(0)), F.element_at("run", -1), F.array_min("run")
    return (runs.where(last["end"] - first["start"] >= min_words)
            .select("row_key", "doc_id", first["line"].alias("first"), last["line"].alias("last"),
                    F.xxhash64(F.col("run.hash")).alias("content"), low["hash"].alias("pick"), low["line"].alias("pick_line")))


def repeated_runs(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Runs of lines that an earlier place has too: row_key, first and last line.

    Places are ordered by doc_id (nulls last) and line. A run of ``min_words`` words is sure to have its smallest line hash
    among the fingerprints, so only runs whose fingerprint has several places can repeat. These are matched by their whole
    content, and sliding them both ways from a fingerprint extends the match: a longer passage is the union of its
    runs. A run of the same document is earlier only if the two do not overlap. No pairs of places are built, as each
    content has one first place. Join keys are hashed anew, so that Spark may split a frequent one between tasks.
    """
    runs = runs_of_lines(hashed_lines(documents), min_words).checkpoint()
    place = F.xxhash64("row_key", "pick_line")
    picks = (runs.groupBy("pick").agg(F.min(place).alias("low"), F.max(place).alias("high"))
             .where("low <> high").select(F.xxhash64("pick").alias("key")))
    near = runs.join(picks, F.xxhash64("pick") == F.col("key"), "left_semi")
    order = F.struct(F.col("doc_id").isNull().alias("last_of_all"), "doc_id", "row_key", "first", "last")
    firsts = near.groupBy("content").agg(F.min(order).alias("at")).select(F.xxhash64("content").alias("key"), "at")
    elsewhere = (F.col("row_key") != F.col("at.row_key")) | (F.col("first") > F.col("at.last"))
    return near.join(firsts, F.xxhash64("content") == F.col("key")).where(elsewhere).select("row_key", "first", "last")


def _with_gone_lines(documents: DataFrame, min_words: int) -> DataFrame:
    """row (all columns of ``documents``), gone (numbers of the lines that repeat, null if none) and text without them."""
    gone = (repeated_runs(documents, min_words).select("row_key", F.explode(F.sequence("first", "last")).alias("line"))
            .groupBy("row_key").agg(F.collect_set("line").alias("gone"))
            .select(F.xxhash64("row_key").alias("key"), F.col("row_key").alias("of"), "gone"))
    rows = documents.select(F.struct("*").alias("row"), row_key("doc_id", "text").alias("row_key"))
    joined = rows.join(gone, (F.xxhash64("row_key") == F.col("key")) & (F.col("row_key") == F.col("of")), "left")
    lines = F.when(F.col("gone").isNotNull(), F.split("row.text", "\n"))
    kept = F.array_sort(F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone"))
    text = F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")
    return joined.withColumn("lines", lines).select("row", "gone", F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(text).alias("text"))


def remove_repeats(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """doc_id, text without repeated passages, and removed_lines (their line numbers from 0) for every row of ``documents``.

    Of each passage of ``min_words`` words or more in whole lines, the first place keeps it and later ones lose it.
    Texts without such a passage stay as they are, null and empty ones included; removed_lines is then null. A text
    that repeats as a whole becomes empty.
    """
    return _with_gone_lines(documents, min_words).select("row.doc_id", "text", F.array_sort("gone").alias("removed_lines"))


def keep_first_passages(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` with all their columns, but without repeated passages and the rows that consist of nothing else.

    ``n_chars`` follows the text where the table has it.
    """
    changed = _with_gone_lines(documents, min_words).where("gone is null or text <> ''")
    new = {"text": F.col("text"), "n_chars": F.when(F.col("gone").isNull(), F.col("row.n_chars")).otherwise(F.length("text").cast("long"))
           if "n_chars" in documents.columns else None}
    return changed.select(*[new[c].alias(c) if c in new else F.col(f"row.`{c}`") for c in documents.columns])
