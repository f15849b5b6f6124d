"""Mix sources to target weights by drawing fixed-length blocks of words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window as W, functions as F

from steelyard.llm.common import WORD, keeps_columns, text_of
from steelyard.session import materialize

BLOCK_WORDS = 256
SHARD_SLOTS = 1024
#: Shards whose counts are summed together before the slots are numbered.
SHARD_GROUP = 1024
MOST_REPEATS = 3
#: Parts in which the documents of one source are laid out, so that no task
#: orders a whole source.
PARTS = 512
#: Multipliers of the index permutations: primes above any number of blocks.
PRIMES = (10**18 + 3, 10**18 + 9)


def word_counts(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the number of words (null text: 0), and two keys.

    ``_content`` is equal for rows that repeat each other in all columns; ``_row``
    tells these apart too. Ids may be null or occur more than once.
    """
    return documents.select("doc_id", "source", F.regexp_count(text_of(), F.lit(WORD)).cast("long").alias("size"),
                            content_key(documents).alias("_content"), F.monotonically_increasing_id().alias("_row"))


def content_key(documents: DataFrame) -> Column:
    """A hash of all columns of a row and of which are null."""
    return F.xxhash64(*documents.columns, *(F.col(c).isNull() for c in documents.columns))


def source_targets(sizes: DataFrame, most: int = MOST_REPEATS) -> DataFrame:
    """Words to take from each source.

    Sources in code point order, null last, weigh 1, 2, 3, 1, ... and share the
    words of the whole table by weight. No target exceeds ``most`` times its
    source; what lies above is shared again by weight. Ordering the sources by
    cap / weight gives the end of that process at once: the sources before some
    place are capped and all others get one common ``level`` per unit of weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last()))
    cap = F.col("source_size") * F.lit(float(most))
    order = W.orderBy(cap / F.col("weight"), "weight", F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(W.unboundedPreceding, -1), order.rowsBetween(0, W.unboundedFollowing)
    everything = W.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (sources.withColumn("weight", ((place - 1) % 3 + 1).cast("double"))
            .withColumn("_level", level).withColumn("_place", F.row_number().over(order))
            .withColumn("_open", F.when(cap >= F.col("_level") * F.col("weight"), F.col("_place")))
            .withColumn("_first", F.min("_open").over(everything))
            .withColumn("_level", F.max(F.when(F.col("_place") == F.col("_first"), F.col("_level"))).over(everything))
            .select("source", "source_size", "weight",
                    F.least(cap, F.coalesce(F.col("_level") * F.col("weight"), cap)).alias("target")))


def draw_blocks(targets: DataFrame, block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS,
                most: int = MOST_REPEATS, seed: int = 0) -> DataFrame:
    """The block in each slot of each output shard: ``shard``, ``source``, ``epoch``, ``block``.

    A shard's slots are draws from the sources' shares. The draws are
    stratified: slot k draws its uniform number from the k-th of
    ``shard_slots`` equal intervals, so the number below a bound x has the
    closed form used here, and a source's count strays from its share by less
    than two slots a shard. A source numbers its slots over all shards; slot j
    takes block ``(a * j + b) mod blocks``, a permutation with its own a and b
    for each pass over the source. Slots beyond ``most`` passes stay empty.

    The first slot of a shard is a sum over groups of shards and then one within
    its group, and shards are dealt over all tasks before their slots are listed.
    """
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = F.ceil(F.col("source_size") / block_words)
    drawn = (targets.filter("target > 0").withColumn("blocks", blocks)
             .withColumn("_slots", F.col("target") * F.col("blocks") / F.col("source_size")))
    order = W.orderBy(F.col("source").asc_nulls_last())
    total = F.sum("_slots").over(W.partitionBy())
    drawn = (drawn.withColumn("_high", F.sum("_slots").over(order.rowsBetween(W.unboundedPreceding, 0)) / total)
             .withColumn("_low", F.coalesce(F.lag("_high").over(order), F.lit(0.0)))
             .withColumn("_high", F.when(F.lead("source_size").over(order).isNull(), 1.0).otherwise(F.col("_high")))
             .withColumn("_total", F.round(total).cast("long")))

    def below(bound: str):
        at = F.col(bound) * F.col("_size")
        draw = F.pmod(F.xxhash64(F.lit(seed), "shard", F.floor(at)), F.lit(1 << 30)) / float(1 << 30)
        return F.floor(at) + F.when(draw < at - F.floor(at), 1).otherwise(0)

    shards = F.greatest(F.ceil(F.col("_total") / shard_slots), F.lit(1))
    first = F.col("_group") * SHARD_GROUP
    counts = (drawn.withColumn("_shards", shards)
              .withColumn("_group", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_shards") - 1) / SHARD_GROUP))))
              .repartition(tasks, "source", "_group")
              .withColumn("shard", F.explode(F.sequence(first, F.least(first + SHARD_GROUP, F.col("_shards")) - 1)))
              .withColumn("_size", F.least(F.lit(shard_slots), F.greatest(F.col("_total"), F.lit(1)) - F.col("shard") * shard_slots))
              .withColumn("_count", below("_high") - below("_low")))
    ahead = lambda over, by, count: F.coalesce(F.sum(count).over(W.partitionBy(*over).orderBy(by).rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    groups = counts.groupBy(F.col("source").alias("_source"), F.col("_group").alias("_at")).agg(F.sum("_count").alias("_sum"))
    groups = groups.select("_source", "_at", ahead(["_source"], "_at", "_sum").alias("_ahead"))
    slots = (counts.withColumn("_from", ahead(["source", "_group"], "shard", "_count")).filter("_count > 0")
             .join(groups, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_group") == F.col("_at")))
             .withColumn("_from", F.col("_from") + F.col("_ahead")).repartition(tasks, "source", "shard")
             .select("shard", "source", "blocks",
                     F.explode(F.sequence(F.col("_from"), F.col("_from") + F.col("_count") - 1)).alias("_slot"))
             .filter(F.col("_slot") < F.col("blocks") * most)
             .withColumn("epoch", F.floor(F.col("_slot") / F.col("blocks"))))
    key = F.pmod(F.xxhash64(F.lit(seed), "source", "epoch"), F.lit(1 << 40))
    factor = F.when(key % 2 == 0, F.lit(PRIMES[0])).otherwise(F.lit(PRIMES[1])).cast("decimal(19,0)")
    at = (F.col("_slot") % F.col("blocks")).cast("decimal(18,0)") * factor + key
    return slots.select("shard", "source", "epoch", F.pmod(at, F.col("blocks").cast("decimal(18,0)")).cast("long").alias("block"))


def lay_out(sizes: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The words each document has in each block of its source.

    The documents of a source stand one after the other, part by part
    (by the hash of the id, or of the whole row if that is null), and every ``block_words`` words make a block.
    """
    parts = sizes.filter("size > 0").withColumn("_part", F.pmod(F.xxhash64(F.coalesce("doc_id", "_content")), F.lit(PARTS)))
    totals = parts.groupBy("source", "_part").agg(F.sum("size").alias("_words"))
    ahead = W.partitionBy("source").orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
    totals = totals.select(F.col("source").alias("_source"), F.col("_part").alias("_at"),
                           F.coalesce(F.sum("_words").over(ahead), F.lit(0)).alias("_ahead"))
    within = W.partitionBy("source", "_part").orderBy("doc_id", "_content", "_row").rowsBetween(W.unboundedPreceding, 0)
    placed = (parts.withColumn("_end", F.sum("size").over(within))
              .join(totals, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_part") == F.col("_at")))
              .withColumn("_end", F.col("_end") + F.col("_ahead")).withColumn("_start", F.col("_end") - F.col("size")))
    low = F.greatest(F.col("_start"), F.col("block") * block_words)
    high = F.least(F.col("_end"), (F.col("block") + 1) * block_words)
    return (placed.withColumn("block", F.explode(F.sequence(F.floor(F.col("_start") / block_words),
                                                            F.floor((F.col("_end") - 1) / block_words))))
            .select("doc_id", "_content", "_row", "source", "block", (low - F.col("_start")).alias("first_word"), (high - low).alias("words")))


def mix_sources(sizes: DataFrame, targets: DataFrame, **options: int) -> DataFrame:
    """What the mix holds: ``shard``, ``epoch``, ``block``, ``doc_id``, ``_content``, ``_row``, ``first_word``, ``words``.

    ``sizes`` is the result of ``word_counts``, ``targets`` of
    ``source_targets``. Every row is a run of words of one document in one
    drawn block; a document without words has none. Results depend on the rows'
    contents alone, so a rerun gives the same mix.
    """
    width = options.get("block_words", BLOCK_WORDS)
    drawn = draw_blocks(targets, **options).select("shard", "epoch", F.col("source").alias("_source"), F.col("block").alias("_block"))
    runs = lay_out(sizes, width)  # neither side has a bounded size, so none may be broadcast
    return (runs.join(drawn.hint("merge"), runs["source"].eqNullSafe(drawn["_source"]) & (runs["block"] == drawn["_block"]))
            .select("shard", "source", "epoch", "block", "doc_id", "_content", "_row", "first_word", "words"))


def words_taken(documents: DataFrame) -> DataFrame:
    """Per row: ``size``, ``source_size``, ``target`` of its source and ``taken`` words."""
    sizes = materialize(word_counts(documents))
    targets = materialize(source_targets(sizes))
    taken = mix_sources(sizes, targets).groupBy("_row").agg(F.sum("words").alias("taken"))
    named = targets.select(F.col("source").alias("_source"), "source_size", "target")
    return (sizes.join(named, sizes["source"].eqNullSafe(named["_source"])).join(taken.hint("merge"), "_row", "left")
            .select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


@keeps_columns
def mixed_documents(documents: DataFrame) -> DataFrame:
    """The documents as the mix takes them, with their columns unchanged.

    A document appears once for each pass that takes some of its words, with
    the words taken in their order (all of them where its blocks were all
    drawn) and the blanks that follow each. ``n_chars``, if there, is counted
    anew. Sources above their target lose words, those below repeat them.
    Rows that repeat each other take their words apart. Each then meets the runs
    of all of them, so one result for each row and pass is kept.
    """
    sizes = materialize(word_counts(documents))
    targets = materialize(source_targets(sizes))
    runs = (mix_sources(sizes, targets).groupBy("_content", "_row", F.col("epoch").alias("_epoch"))
            .agg(F.array_sort(F.collect_list(F.struct("first_word", "words"))).alias("_runs"), F.sum("words").alias("_words")))
    parts = F.regexp_extract_all(text_of(), F.lit(f"({WORD}[\\x20\\x09-\\x0D]*)"), F.lit(1))
    cut = F.array_join(F.flatten(F.transform("_runs", lambda r: F.slice("_parts", (r["first_word"] + 1).cast("int"), r["words"].cast("int")))), "")
    mixed = (documents.withColumn("_content", content_key(documents)).join(runs, "_content")
             .dropDuplicates(["_content", "_row", "_epoch"]).withColumn("_parts", parts))
    whole = F.size("_parts") == F.col("_words")
    mixed = mixed.withColumn("text", F.when(whole, F.col("text")).otherwise(cut))
    if "n_chars" in documents.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return mixed.select(documents.columns)
