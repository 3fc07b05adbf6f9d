"""Mixes sources to target weights, in output shards that can be written side by side.

The words of a source are laid end to end and cut into blocks of a fixed
length. Every output shard draws how many of its slots each source fills, and
a source's slots go through a pseudorandom permutation of its blocks, once
around before any block comes again. Slots and texts then meet by block number.

Everything here is DataFrame functions, and the result depends on the rows
alone, not on how they are partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from burstline.llm.common import checkpointed
from burstline.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Words in a block.
BLOCK_WORDS = 64
#: Blocks in an output shard; the last one may have fewer.
SHARD_SLOTS = 1 << 18
#: Documents that are numbered together.
PART_ROWS = 10_000
#: Rounds of the permutation.
ROUNDS = 24


def with_targets(sources: DataFrame, share: float = 1.5, weights: tuple[int, ...] = (5, 2, 1), most: float = 2.0) -> DataFrame:
    """Adds ``target`` to a table of one row for each ``source`` with its ``source_size``.

    In the order of their names, null last, the sources take the weights in
    turn and divide ``share`` times all sizes by them. None gets more than
    ``most`` times its own size; the others divide what is left over.
    """
    every, by_name = Window.partitionBy(), Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sources.withColumns({
        "weight": F.get(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))),
        "limit": F.col("source_size") * F.lit(float(most)),
    })
    # Sources reach their limit in this order as the level, the target per weight, rises.
    fuller = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) * F.lit(float(share)) - F.coalesce(F.sum("limit").over(fuller), F.lit(0.0))
    level = left / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(fuller), F.lit(0)))
    target = F.least("limit", F.col("weight") * F.max("level").over(every))
    return weighed.withColumn("level", level).withColumn("target", target).drop("weight", "limit", "level")


def permuted(rows: DataFrame, index: str, count: str, seed: str) -> DataFrame:
    """Replaces ``index`` by its place in a pseudorandom permutation of the numbers from 0 to below ``count``.

    Each round pairs all numbers up and swaps some pairs (Hoang, Morris and
    Rogaway, 2012), so no two numbers ever share a place. The rounds are steps
    of their own, which Spark compiles; nested, their cost would multiply.
    Store the result before filtering or joining it, since Spark would nest
    them to move a filter to the front.
    """
    for turn in range(ROUNDS):
        other = F.pmod(F.pmod(F.xxhash64(seed, F.lit(turn)), F.col(count)) - F.col(index), F.col(count))
        swap = F.xxhash64(seed, F.lit(turn), F.col(index).bitwiseXOR(F.col("_other"))).bitwiseAND(F.lit(1)) == 1
        rows = rows.withColumn("_other", other).withColumn(index, F.when(swap, F.col("_other")).otherwise(F.col(index)))
    return rows.drop("_other")


def _shard_counts(sources: DataFrame, shard_slots: int) -> DataFrame:
    """How many slots of each shard a source fills: ``key``, ``blocks``, ``shard`` and ``n``.

    A shard's slots are a multinomial draw by the sources' shares. As in
    residual resampling, the whole part of each expected number is taken as
    it is and only the rest is drawn, which keeps sources near their targets.
    """
    every = Window.partitionBy()
    wanted = sources.where("blocks > 0").withColumn("wanted", F.col("target") / F.col("source_size") * F.col("blocks"))
    wanted = wanted.withColumn("all", F.sum("wanted").over(every)).withColumn("slots", F.ceil("all"))
    shard = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / shard_slots)))
    shares = wanted.select("key", "blocks", "slots", (F.col("wanted") / F.col("all")).alias("share"), shard.alias("shard"))
    size = F.least(F.lit(shard_slots), F.col("slots") - F.col("shard") * shard_slots)
    in_shard = Window.partitionBy("shard")
    shares = shares.withColumn("expected", size * F.col("share")).withColumn("n", F.floor("expected")).withColumn("rest", F.col("expected") - F.col("n"))
    shares = shares.withColumns({
        "upto": F.sum("rest").over(in_shard.orderBy("key")),
        "rests": F.sum("rest").over(in_shard),
        "draws": size - F.sum("n").over(in_shard),
        "first": F.row_number().over(in_shard.orderBy("key")) == 1,
    })
    # Each source's stretch of the rests, and the draws, which fall into one of the stretches each.
    stretch = F.struct((F.col("upto") - F.col("rest")).alias("at"), F.col("key").alias("source"), F.col("n").alias("n"))
    draw = lambda i: F.struct((F.pmod(F.xxhash64("shard", i), F.lit(1 << 52)) / float(1 << 52) * F.col("rests")).alias("at"), F.lit(None).cast("string").alias("source"), F.lit(1).cast("long").alias("n"))
    drawn = F.when(F.col("first") & (F.col("draws") > 0), F.transform(F.sequence(F.lit(1).cast("long"), F.greatest("draws", F.lit(1))), draw))
    points = shares.select("shard", F.explode(F.concat(F.array(stretch), F.coalesce(drawn, F.array().cast("array<struct<at:double,source:string,n:bigint>>")))).alias("point"))
    before = Window.partitionBy("shard").orderBy("point.at", F.col("point.source").isNull(), "point.source")
    found = points.select("shard", F.last("point.source", ignorenulls=True).over(before).alias("key"), "point.n")
    counts = found.groupBy("key", "shard").agg(F.sum("n").alias("n"))
    return counts.join(sources.select("key", "blocks"), "key")


def drawn_slots(sources: DataFrame, shard_slots: int = SHARD_SLOTS, tasks: int = 1, most: int = 2) -> DataFrame:
    """Which block stands in which shard: ``key``, ``block``, ``shard`` and ``round``, how often the block came before.

    A slot that would repeat a block more often than ``most`` allows stays
    empty. ``tasks`` share the work.
    """
    upto = F.sum("n").over(Window.partitionBy("key").orderBy("shard"))  # one row for each shard
    counts = _shard_counts(sources, shard_slots).where("n > 0").withColumn("upto", upto).repartition(tasks, "key", "shard")
    slots = counts.withColumn("slot", F.explode(F.sequence(F.col("upto") - F.col("n"), F.col("upto") - 1)))
    slots = slots.select("key", "shard", "blocks", F.floor(F.col("slot") / F.col("blocks")).alias("round"), F.pmod("slot", "blocks").alias("block"))
    slots = slots.where(F.col("round") < most).withColumn("seed", F.xxhash64("key", "round"))
    return permuted(slots, "block", "blocks", "seed").select("key", "block", "shard", "round")


def mix_sources(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
    block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS, part_rows: int = PART_ROWS,
) -> DataFrame:
    """The pieces of all texts with the output shards they stand in.

    Columns: the document's id, ``size`` (its words), its source's
    ``source_size`` and ``target`` in words, ``start`` (words of the source
    before the document), the piece's ``first`` word, its number of ``words``
    and its ``text`` with single spaces, then ``shard`` and ``place``. Sorting
    a shard by ``place`` gives it in mixed order. Pieces that stand in several
    places have several rows; those that the mix leaves out, one without a
    shard. A text without words has one piece, of no words. Documents are told
    apart by source and ``start``, so repeated ids and rows all count. An
    empty table gives no rows.
    """
    # No source is a source of its own, apart from the empty name.
    key = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    parts = docs.count() // part_rows + 1
    named = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(source).cast("string").alias("source"), key.alias("key"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"), F.xxhash64(doc_id, text).alias("order"),
    ).withColumn("part", F.pmod("order", F.lit(parts)))
    sizes = checkpointed(named.groupBy("key", "source", "part").agg(F.sum("size").alias("part_size")))
    sources = with_targets(sizes.groupBy("key", "source").agg(F.sum("part_size").alias("source_size")))
    sources = checkpointed(sources.withColumn("blocks", F.ceil(F.col("source_size") / block_words)))
    before = F.sum("part_size").over(Window.partitionBy("key").orderBy("part")) - F.col("part_size")  # one row for each part
    starts = sizes.select("key", "part", before.alias("before")).join(sources.select("key", "source_size", "target"), "key")
    in_part = Window.partitionBy("key", "part").orderBy("order", "doc_id")
    placed = named.join(starts, ["key", "part"]).withColumn("start", F.col("before") + F.sum("size").over(in_part.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    end = F.col("start") + F.col("size")
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))

    def piece(block: Column) -> Column:
        first = F.greatest(block * block_words, F.col("start")) - F.col("start")
        size = F.least((block + 1) * block_words, end) - F.col("start") - first
        held = F.array_join(F.slice("all_words", first.cast("int") + 1, size.cast("int")), " ")
        return F.struct(block.alias("block"), first.alias("first"), size.alias("words"), held.alias("text"))

    whole = F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))
    nothing = F.array(F.struct(F.lit(-1).cast("long").alias("block"), F.lit(0).cast("long").alias("first"), F.lit(0).cast("long").alias("words"), F.lit("").alias("text")))
    pieces = placed.withColumn("all_words", words).select(
        "key", "doc_id", "size", "source_size", "target", "start", F.explode(F.when(F.col("size") > 0, F.transform(whole, piece)).otherwise(nothing)).alias("piece")
    ).select("key", "doc_id", "size", "source_size", "target", "start", "piece.*")
    mixed = pieces.join(checkpointed(drawn_slots(sources, shard_slots, parts)), ["key", "block"], "left")
    place = F.when(F.col("shard").isNotNull(), F.xxhash64("key", "block", "round"))
    return mixed.select(
        F.col("doc_id").alias(doc_id), "key", "size", "source_size", "target", "start", "first", "words", "text", "shard", place.alias("place")
    )


def mixed_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix by source weights takes, beside its source's target."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"))
    taken = F.sum(F.when(F.col("shard").isNotNull(), F.col("words")).otherwise(0))
    per_document = mixed.groupBy("doc_id", "key", "start", "size", "source_size", "target").agg(taken.alias("taken"))
    return per_document.select("doc_id", "size", "source_size", "target", "taken")
