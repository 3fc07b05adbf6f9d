"""Exact deduplication by block naming.

Every text is cut into blocks of a fixed size. Equal blocks at the same place
get the same name, then equal pairs of neighbouring names do, and so on, until
each document has a single name. Names are first occurrences, not hashes, so
two documents share one exactly if their texts are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burstline.llm.common import checkpointed, document_key, keep_listed
from burstline.sources.tables import read_table

#: The characters that don't count when texts are compared: space and \x09 to \x0D.
IGNORED = "[ \\x09-\\x0D]+"


def _normalised(text: str) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), IGNORED, "")


def _name(parts: DataFrame, columns: list[str]) -> DataFrame:
    """Gives rows that agree in ``columns`` the same name: the least document among them.

    Minima are combined before the shuffle and joined back, so a part that
    a third of the corpus shares is neither gathered nor sorted in one task.
    """
    names = parts.groupBy(*columns).agg(F.min("key").alias("name"))
    return parts.join(names, columns).select("key", "place", "parts", "name")


def name_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", block_bytes: int = 4096) -> DataFrame:
    """One name for each document: columns ``key`` and ``name``, the key of the least equal document.

    Null texts count as empty. Rows that repeat both id and text are one document.
    """
    content = F.encode(_normalised(text), "UTF-8")
    blocks = docs.select(document_key(doc_id, text).alias("key"), content.alias("content")).withColumn(
        "parts", F.greatest(F.lit(1), F.ceil(F.length("content") / block_bytes)).cast("int")
    )
    cut = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda i: F.struct(i.alias("place"), F.substring(F.col("content"), i * block_bytes + 1, F.lit(block_bytes)).alias("block")),
    )
    blocks = blocks.select("key", "parts", F.explode(cut).alias("b")).select("key", "parts", "b.place", "b.block")
    named = checkpointed(_name(blocks, ["parts", "place", "block"]).distinct())
    done = named.where("parts = 1").select("key", "name")
    rest = named.where("parts > 1")
    while not rest.isEmpty():
        pairs = rest.groupBy("key", "parts", F.floor(F.col("place") / 2).cast("int").alias("pair")).agg(
            F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("left"),
            F.max(F.when(F.col("place") % 2 == 1, F.col("name"))).alias("right"),
        )
        # A struct, so that a pair without a right half is a value that joins.
        pairs = pairs.withColumn("right", F.struct("right"))
        pairs = pairs.select("key", F.ceil(F.col("parts") / 2).cast("int").alias("parts"), F.col("pair").alias("place"), "left", "right", F.col("parts").alias("of"))
        named = checkpointed(_name(pairs, ["of", "place", "left", "right"]))
        done = done.union(named.where("parts = 1").select("key", "name"))
        rest = named.where("parts > 1")
    return done


def duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", block_bytes: int = 4096) -> DataFrame:
    """Every document with the one that stays for it.

    Texts are equal if they agree after white space is deleted. Of equal texts
    the longest original stays (in characters), then the smallest id (null
    ids first). Returns ``key``, the id under its own name, ``keep_id``,
    ``group_size``, ``kept``, ``text_sha256`` and ``listings``: rows that
    repeat both id and text make one row here, and count in ``group_size``.
    An empty table gives no rows.
    """
    facts = (
        docs.select(
            document_key(doc_id, text).alias("key"),
            F.length(F.coalesce(text, F.lit(""))).alias("chars"),
            F.unhex(F.sha2(F.encode(_normalised(text), "UTF-8"), 256)).alias("sha"),
        )
        .groupBy("key", "chars", "sha")
        .agg(F.count("*").alias("listings"))
    )
    rows = checkpointed(facts.join(name_documents(docs, doc_id, text, block_bytes), "key"))
    groups = rows.groupBy("name").agg(
        F.sum("listings").alias("group_size"), F.min(F.struct((-F.col("chars")).alias("c"), F.col("key").alias("k")))["k"].alias("keep")
    )
    return rows.join(groups, "name").select(
        "key",
        F.col("key.id").alias(doc_id),
        F.col("keep.id").alias("keep_id"),
        "group_size",
        (F.col("key") == F.col("keep")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
        "listings",
    )


def drop_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of ``docs`` for every distinct text, by the rules of duplicate_groups."""
    kept = duplicate_groups(docs, doc_id, text).where("kept").select("key", "listings")
    return keep_listed(docs, kept, doc_id, text)


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of a corpus with the copy that stays for it."""
    groups = duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
