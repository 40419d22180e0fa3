"""A training mix that draws blocks of equal length of each source's words to match target weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mothcast.llm.texts import row_key, word_array

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_WORDS = 64
SHARD_SLOTS = 4096
#: Hash groups of a source within which word offsets are summed, so that no source is summed in one task.
GROUPS = 1024
#: Slots that one row is expanded to at most.
RUN = 50_000
ROUNDS = 12


def shuffled(index: Column, size: Column, *seed: Column) -> Column:
    """Image of ``index`` under a seeded pseudorandom permutation of 0 to ``size`` - 1.

    A swap-or-not shuffle: each round pairs the numbers up and swaps a pair if a hash of it says so.
    """
    def swap(x: Column, r: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(r, *seed), size) - x, size)
        return F.when(F.xxhash64(r, F.greatest(x, partner), *seed).bitwiseAND(F.lit(1)) == 1, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index.cast("long"), swap)


def measure(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents``: row_id, row_key, doc_id, name (of its source), size in words, start in its source, and words of the source.

    The words of a source form one stream, in an order that depends on the rows alone. ``name`` is '=' and the source, or '~'
    for null.
    """
    sized = documents.select(
        F.monotonically_increasing_id().alias("row_id"), row_key("doc_id", "text").alias("row_key"), "doc_id", "source",
        F.size(word_array(F.col("text"))).cast("long").alias("size")).checkpoint()
    group = F.pmod(F.xxhash64("row_key"), F.lit(GROUPS))
    named = sized.withColumn("name", F.coalesce(F.concat(F.lit("="), "source"), F.lit("~"))).withColumn("part", group)
    inner = Window.partitionBy("name", "part").orderBy("row_key", "row_id").rowsBetween(Window.unboundedPreceding, 0)
    outer = Window.partitionBy("name").orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    parts = (named.groupBy("name", "part").agg(F.sum("size").alias("words"))
             .select("name", "part", (F.sum("words").over(outer) - F.col("words")).alias("before"),
                     F.sum("words").over(Window.partitionBy("name")).alias("source_words")))
    return (named.withColumn("within", F.sum("size").over(inner) - F.col("size")).join(parts, ["name", "part"])
            .select("row_id", "row_key", "doc_id", "name", "size", (F.col("before") + F.col("within")).alias("start"), "source_words"))


def source_targets(measured: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """name, source_size and target (words) of each source.

    Sources in order of their names, null last, weigh ``weights`` in turn and share the words of all sources by weight. No
    target is above ``max_repeats`` times its source's size; what is cut off goes to the others by weight. That is the
    level at which the sum of min(cap, level * weight) is the whole: sources are capped in order of cap / weight.
    """
    whole = Window.partitionBy()
    by_name = whole.orderBy(F.col("name") == "~", "name")
    by_cap = whole.orderBy(F.col("cap") / F.col("weight"), "name").rowsBetween(Window.unboundedPreceding, -1)
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    sources = (measured.groupBy("name").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn).cast("double"))
               .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
               .withColumn("left", F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(by_cap), F.lit(0.0)))
               .withColumn("heavy", F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(by_cap), F.lit(0.0))))
    # the sources before the level's place are those that it would lift above their cap
    level = F.max(F.when(F.col("left") <= F.col("cap") / F.col("weight") * F.col("heavy"), F.col("left") / F.col("heavy"))).over(whole)
    return sources.withColumn("level", level).select(
        "name", "source_size", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap")).alias("target"))


def draw_blocks(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The slots of the mix: shard, slot in the shard, source name and number of the block that fills it.

    A source has as few blocks of up to ``block_words`` words as hold it, equal in length but for one word. Each slot draws
    its source with the blocks that make up the targets as probabilities, so every shard has multinomial source counts. The
    draws are stratified over the whole mix: the k-th lies in the k-th of as many equal parts, in pseudorandom order of
    slots. So a source's number of blocks is off its target by less than one, and the blocks that are a word shorter, fewer
    than ``block_words``, add less than another block. The n-th draw of a source gets the n-th block
    of the source's own pseudorandom permutation, and all its blocks are used before one comes again.
    """
    whole = Window.partitionBy()
    upto = whole.orderBy("name").rowsBetween(Window.unboundedPreceding, 0)
    drawn = (targets.where("source_size > 0").withColumn("blocks", F.ceil(F.col("source_size") / block_words))
             .withColumn("due", F.col("target") * F.col("blocks") / F.col("source_size"))
             .withColumn("high", F.sum("due").over(upto))
             .withColumn("low", F.coalesce(F.lag("high").over(whole.orderBy("name")), F.lit(0.0)))
             .withColumn("slots", F.round(F.max("high").over(whole)).cast("long"))
             .withColumn("from", F.greatest(F.ceil(F.col("low") - 0.5), F.lit(0)))
             # rounded sums must not add a block to a source that is due a whole number of them
             .select("name", "slots", "blocks", "from",
                     F.least(F.ceil(F.col("high") - 0.5), "slots", F.col("from") + F.ceil(F.col("due") - 1e-6)).alias("to"))
             .where("to > from"))
    runs = (drawn.withColumn("first", F.explode(F.sequence("from", F.col("to") - 1, F.lit(RUN).cast("long"))))
            .repartition(int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions")), "name", "first"))
    each = runs.withColumn("k", F.explode(F.sequence("first", F.least(F.col("first") + RUN, "to") - 1)))
    place = shuffled(F.col("k"), F.col("slots"), F.lit(11))
    turn = F.col("k") - F.col("from")
    block = shuffled(turn % F.col("blocks"), F.col("blocks"), F.xxhash64("name"))
    return (each.select("name", block.alias("block"), place.alias("place"))
            .select("name", "block", F.floor(F.col("place") / SHARD_SLOTS).alias("shard"), (F.col("place") % SHARD_SLOTS).alias("slot")))


def plan_mix(measured: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix as spans of documents: shard, slot, name, row_id, row_key, doc_id, first_word and n_words.

    The words of a slot are the spans with its shard and slot, in order of ``part``.
    """
    # the first ``longer`` blocks of a source have a word more than the others, which have ``least`` words
    count = F.ceil(F.col("source_words") / block_words)
    least, longer = F.col("least"), F.col("longer")

    def block_of(word: Column) -> Column:
        rest = word - longer * (least + 1)
        return F.when(rest < 0, F.floor(word / (least + 1))).otherwise(longer + F.floor(rest / least))

    def first_word(block: Column) -> Column:
        return block * least + F.least(block, longer)

    low = F.greatest(F.col("start"), first_word(F.col("block")))
    high = F.least(F.col("start") + F.col("size"), first_word(F.col("block") + 1))
    spans = (measured.where("size > 0")
             .withColumn("least", F.floor(F.col("source_words") / count)).withColumn("longer", F.col("source_words") % count)
             .withColumn("block", F.explode(F.sequence(block_of(F.col("start")), block_of(F.col("start") + F.col("size") - 1))))
             .select("name", "block", "row_id", "row_key", "doc_id", low.alias("part"), (low - F.col("start")).alias("first_word"), (high - low).alias("n_words")))
    # Spark takes the slots for a small table, as they grow out of a few rows; the hint keeps it from broadcasting them
    return draw_blocks(targets, block_words).hint("merge").join(spans, ["name", "block"])


def words_taken(documents: DataFrame) -> DataFrame:
    """What the mix takes of every row of ``documents`` (doc_id, text, source).

    doc_id, size (words), source_size, target (words, of its source) and taken (words in the mix, repeats counted, at most
    three times the size). Null texts have size 0 and are not taken; documents without a source form a source.
    """
    measured = measure(documents).checkpoint()
    targets = source_targets(measured).checkpoint()
    taken = plan_mix(measured, targets).groupBy("row_id").agg(F.sum("n_words").alias("taken"))
    return (measured.join(targets, "name").join(taken, "row_id", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def mixed_texts(documents: DataFrame) -> DataFrame:
    """The mix itself: shard, slot, part (order in the slot), source, doc_id, n_words and text (words joined by spaces).

    Each document is read once for all its spans.
    """
    measured = measure(documents).checkpoint()
    spans = plan_mix(measured, source_targets(measured).checkpoint())
    per_row = spans.groupBy("row_key").agg(F.collect_list(F.struct("shard", "slot", "part", "first_word", "n_words")).alias("spans"))
    texts = documents.select(row_key("doc_id", "text").alias("row_key"), "doc_id", "source", "text")
    words = (texts.join(per_row, "row_key").dropDuplicates(["row_key"])
             .select("doc_id", "source", "spans", word_array(F.col("text")).alias("words")))
    span = lambda name: F.col("span." + name)
    text = F.array_join(F.slice("words", (span("first_word") + 1).cast("int"), span("n_words").cast("int")), " ")
    return (words.withColumn("span", F.explode("spans"))
            .select(span("shard"), span("slot"), span("part"), "source", "doc_id", span("n_words"), text.alias("text")))
