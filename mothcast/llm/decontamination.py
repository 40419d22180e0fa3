"""Benchmark passages in documents, found by a prefix-filtered set join over word shingles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mothcast.llm.texts import row_key

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
#: Benchmark shingles up to which their table, of 8 bytes each, is sent to every task; a larger one is shuffled.
BROADCAST_SHINGLES = 2_000_000
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Java pattern of what separates words: ASCII but digits and letters.
GAPS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"


def plain_words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, A-Z in lower case. The first and last may be empty strings."""
    return F.split(F.translate(F.coalesce(text, F.lit("")), CAPITALS, CAPITALS.lower()), GAPS)


def shingle(words: str, at: Column, size: int) -> Column:
    """Hash of ``size`` words from a place on."""
    return F.xxhash64(F.lit(size), *[F.get(words, at + i) for i in range(size)])


def benchmark_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Every distinct run of ``window_words`` words of an item, or all its words if it has fewer.

    item_id, words (joined by spaces), length, and shingles: structs of token and offset. Items without words have none.
    """
    words = F.filter(plain_words(F.col("text")), lambda w: w != "")
    items = benchmark.select("item_id", words.alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - window_words + 1))
    each = (items.withColumn("start", F.explode(starts))
            .select("item_id", F.slice("words", F.col("start"), F.lit(window_words)).alias("window")).distinct())
    tokens = lambda size: F.transform(
        F.sequence(F.lit(0), F.size("window") - size),
        lambda i: F.struct(shingle("window", i, size).alias("token"), i.alias("offset")))
    shingles = tokens(SHINGLE_WORDS)
    for size in range(SHINGLE_WORDS - 1, 0, -1):
        shingles = F.when(F.size("window") <= size, tokens(size)).otherwise(shingles)
    return each.select("item_id", F.array_join("window", " ").alias("words"), F.size("window").alias("length"), shingles.alias("shingles"))


def shared_shingles(documents: DataFrame, tokens: DataFrame, sizes: list[int], window_words: int, small: bool) -> DataFrame:
    """Places of documents where a shingle of the benchmark begins, and one row for every document.

    row_key, doc_id, n_words, place, token (null if none begins there), words (the next ``window_words`` words from a
    token's place on) and document (true for one row of each document). ``small`` says that ``tokens`` may go to every task.
    """
    split = documents.select(row_key("doc_id", "text").alias("row_key"), "doc_id", plain_words(F.col("text")).alias("all"))
    empty = lambda i: (F.element_at("all", i) == "").cast("int")
    count = F.greatest(F.size("all") - empty(1) - empty(-1), F.lit(0))
    places = split.select("row_key", "doc_id", "all", count.cast("long").alias("n_words"),
                          F.explode(F.sequence(F.lit(0), F.size("all") - 1)).alias("place"))
    hashes = [shingle("all", F.col("place"), size) for size in sizes or [SHINGLE_WORDS]]
    if len(hashes) == 1:
        hashed = places.select("*", hashes[0].alias("hash"), (F.col("place") == 0).alias("document"))
    else:
        hashed = (places.select("*", F.posexplode(F.array(*hashes)).alias("turn", "hash"))
                  .withColumn("document", (F.col("place") == 0) & (F.col("turn") == 0)))
    following = F.array_join(F.slice("all", F.col("place") + 1, F.lit(window_words)), " ")
    if small:
        tokens = F.broadcast(tokens)
    else:  # a shuffled place takes the words that it needs along, not the whole text
        hashed, following = hashed.withColumn("following", following).drop("all"), F.col("following")
    return (hashed.join(tokens, F.col("hash") == F.col("token"), "left").where("token is not null or document")
            .select("row_key", "doc_id", "n_words", "place", "token", "document",
                    F.when(F.col("token").isNotNull(), following).alias("words")))


def find_passages(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> tuple[DataFrame, DataFrame]:
    """The documents with their word counts, and where windows of benchmark items occur in them.

    The first table has row_key, doc_id and n_words for each row of ``documents``, the second distinct rows of row_key,
    item_id, place and length.

    A window that occurs has all its shingles in the document, so it is enough to look for its rarest one, by the counts
    over all documents. A match fixes where the window would begin, which has to lie in the document; the window's
    words are then compared with those that follow there.
    """
    windows = benchmark_windows(benchmark, window_words).checkpoint()
    tokens = windows.select(F.explode("shingles.token").alias("token")).distinct()
    sizes = [r[0] for r in windows.select(F.least("length", F.lit(SHINGLE_WORDS))).distinct().collect()]
    shared = shared_shingles(documents, tokens, sizes, window_words, tokens.count() <= BROADCAST_SHINGLES).checkpoint()
    matched = shared.where("token is not null")
    counts = matched.groupBy("token").agg(F.count("*").alias("found"))
    rarest = (windows.select("item_id", "words", "length", F.size("shingles").alias("needed"), F.explode("shingles").alias("s"))
              .select("item_id", "words", "length", "needed", F.col("s.token").alias("token"), F.col("s.offset").alias("offset"))
              .join(counts, "token").groupBy("item_id", "words", "length", "needed")
              .agg(F.count("*").alias("there"), F.min(F.struct("found", "offset", "token")).alias("rare"))
              .where("there = needed")
              .select("item_id", F.col("words").alias("window"), "length", F.col("rare.offset").alias("offset"), F.xxhash64("rare.token").alias("key")))
    starts = (matched.join(rarest, F.xxhash64("token") == F.col("key"))
              .select("row_key", "item_id", "window", "length", (F.col("place") - F.col("offset")).alias("start")).where("start >= 0").distinct())
    heads = matched.select(F.col("row_key").alias("in"), F.col("place").alias("at"), F.concat("words", F.lit(" ")).alias("ahead")).distinct()
    same = F.startswith("ahead", F.concat("window", F.lit(" ")))
    found = (starts.join(heads, (F.col("row_key") == F.col("in")) & (F.col("start") == F.col("at")) & same)
             .select("row_key", "item_id", F.col("start").alias("place"), "length").distinct())
    return shared.where("document").select("row_key", "doc_id", "n_words"), found


def report_overlap(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """How much of every row of ``documents`` (doc_id, text) are passages of ``benchmark`` (item_id, text).

    doc_id, n_words, n_hit (words inside an occurring window), n_items (items with occurring windows), items_sha256
    (SHA-256 of their ids, sorted as strings and joined by commas) and contaminated. Null and empty texts have no words and
    no hits; a null item_id marks hits but is no item.
    """
    rows, found = find_passages(documents, benchmark, window_words)
    end = F.col("place") + F.col("length")
    before = Window.partitionBy("row_key").orderBy("place", "length").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max(end).over(before), F.lit(0))
    new = F.greatest(F.lit(0), end - F.greatest("place", reached))
    items = F.array_sort(F.collect_set(F.col("item_id").cast("string")))
    hits = (found.withColumn("new", new).groupBy("row_key").agg(F.sum("new").alias("n_hit"), items.alias("items"))
            .select(F.col("row_key").alias("in"), "n_hit", "items"))
    return (rows.join(hits, F.col("row_key") == F.col("in"), "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
                    F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
                    F.col("n_hit").isNotNull().alias("contaminated")))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``documents`` in which no window of a benchmark item occurs, with all their columns."""
    _, found = find_passages(documents, benchmark, window_words)
    rows = documents.select(F.struct("*").alias("row"), row_key("doc_id", "text").alias("row_key"))
    return rows.join(found.select("row_key").distinct(), "row_key", "left_anti").select("row.*")
