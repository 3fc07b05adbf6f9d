"""Steps shared by the corpus operators: stable intermediate tables, document keys, connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burstline.sources.tables import run_dir, work_root


def checkpointed(df: DataFrame) -> DataFrame:
    """The same rows, stored in the cluster's shared checkpoint folder and cut from their lineage."""
    root = work_root(df.sparkSession)
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """The same rows, written as a Parquet table in the shared folder: smaller than a checkpoint, for large tables."""
    path = run_dir(df.sparkSession, "corpus", "steps")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def free_names(docs: DataFrame, *names: str) -> list[str]:
    """Names for columns that a step adds for itself: those given, or longer ones if the table has them."""
    taken, found = {c.lower() for c in docs.columns}, []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        found.append(name)
    return found


def document_key(doc_id: str, text: str) -> Column:
    """Names a document by its id and a hash of its text.

    Ids that are null or used for several texts still name one document
    each; rows that repeat both id and text are one document listed twice.
    """
    return F.struct(F.col(doc_id).alias("id"), F.xxhash64(F.coalesce(text, F.lit(""))).alias("text_hash"))


def keep_listed(docs: DataFrame, listed: DataFrame, doc_id: str, text: str) -> DataFrame:
    """The rows of ``docs`` whose document is in ``listed``, each document once.

    ``listed`` has the columns ``key`` (see document_key) and ``listings``, how
    often the document stands in ``docs``. Only documents listed more than
    once pay for removing their repeats.
    """
    own_id, own_hash, wanted_id, wanted_hash = free_names(docs, "_id", "_hash", "_wanted_id", "_wanted_hash")

    def join(keys: DataFrame) -> DataFrame:
        keyed = docs.withColumns({own_id: F.col(doc_id), own_hash: document_key(doc_id, text)["text_hash"]})
        keys = keys.select(F.col("key.id").alias(wanted_id), F.col("key.text_hash").alias(wanted_hash))
        on = F.col(own_id).eqNullSafe(F.col(wanted_id)) & (F.col(own_hash) == F.col(wanted_hash))
        return keyed.join(keys, on, "left_semi")

    once = join(listed.where("listings = 1"))
    repeated = join(listed.where("listings > 1")).dropDuplicates([own_id, own_hash])
    return once.unionByName(repeated).select(*docs.columns)


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node: columns ``node`` and ``component``.

    ``links`` has the node columns ``a`` and ``b``. Large-star and small-star
    steps (Kiveris et al., 2014) replace links by shorter ones until every
    node points at its component's smallest. Minima are aggregated before the
    shuffle, and a hub's links are joined, never gathered.
    """
    edges = checkpointed(links.where("a <> b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).distinct())
    before = None
    while True:
        both = edges.select(F.col("v").alias("x"), F.col("u").alias("y")).union(edges.select(F.col("u"), F.col("v")))
        least = both.groupBy("x").agg(F.least(F.min("y"), F.first("x")).alias("m"))
        large = both.join(least, "x").where("y > x").select(F.col("y").alias("v"), F.col("m").alias("u")).distinct()
        least = large.groupBy("v").agg(F.min("u").alias("m"))
        small = large.join(least, "v").select(F.col("u").alias("v"), F.col("m").alias("u")).where("v <> u")
        edges = checkpointed(small.union(least.select("v", "m")).distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("u").alias("node"), F.col("u").alias("component")).distinct()
    return edges.select(F.col("v").alias("node"), F.col("u").alias("component")).union(roots)
