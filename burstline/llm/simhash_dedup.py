"""Near-duplicate documents by SimHash fingerprints.

A 64-bit fingerprint is embedded as the number of set bits in each of its
segments. The Manhattan distance of two such vectors never exceeds the number
of bits in which the fingerprints differ, so documents that are close meet at
a grid point next to both; an exact comparison of the bits follows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burstline.llm.common import checkpointed, connected_components, document_key, keep_listed
from burstline.sources.tables import read_table

#: The lower bit of each two-bit segment.
LOW_BITS = 0x5555555555555555


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash over word shingles, repeats included; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - last].tolist(), ends[last:].tolist())
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in spans), np.uint64, len(words) - last)
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 16384):
        counts += np.unpackbits(hashes[i : i + 16384].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">u8")[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3) -> DataFrame:
    """Columns ``key`` (see document_key) and ``fingerprint`` (a long) for every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            prints = pa.array(np.array(values, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], ["key", "fingerprint"])

    rows = docs.select(document_key(doc_id, text).alias("key"), F.col(text).alias("text"))
    schema = rows.select("key", F.lit(0).cast("long").alias("fingerprint")).schema
    return rows.mapInArrow(run, schema)


def _grid_point(value: Column) -> Column:
    """The numbers of set bits (0 to 2) in the fingerprint's 32 segments of two bits, two bits each."""
    upper = F.shiftrightunsigned(value, 1)
    ones = value.bitwiseXOR(upper).bitwiseAND(F.lit(LOW_BITS))
    twos = F.shiftleft(value.bitwiseAND(upper).bitwiseAND(F.lit(LOW_BITS)), 1)
    return ones.bitwiseOR(twos)


def _signed(bits: int) -> int:
    return bits - 2**64 if bits >= 2**63 else bits


def _with_neighbours(point: Column) -> Column:
    """A grid point and those one step away: a segment's count goes between 0 and 1 or between 1 and 2."""
    low = F.array(*(F.lit(_signed(1 << i)) for i in range(0, 64, 2)))
    high = F.array(*(F.lit(_signed(2 << i)) for i in range(0, 64, 2)))
    from_zero_or_one = F.transform(F.filter(high, lambda h: point.bitwiseAND(h) == 0), lambda h: point.bitwiseXOR(F.shiftrightunsigned(h, 1)))
    from_one_or_two = F.transform(
        F.filter(low, lambda b: point.bitwiseAND(b.bitwiseOR(F.shiftleft(b, 1))) != 0),
        lambda b: point.bitwiseXOR(b.bitwiseOR(F.shiftleft(b, 1))),
    )
    return F.concat(F.array(point), from_zero_or_one, from_one_or_two)


def linked_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs ``a`` < ``b`` of the distinct values of ``fingerprint`` that differ in ``max_bits`` bits or fewer.

    Vectors at a Manhattan distance of d have a grid point in common that lies
    at most d / 2 steps, rounded up, from either. Only fingerprints that meet
    there are compared. Each fingerprint has dozens of points, which Spark's
    size estimate leaves out, so the join is told to shuffle both sides.
    """
    at = prints.select("fingerprint").distinct().withColumn("point", _grid_point(F.col("fingerprint")))
    for _ in range((max_bits + 1) // 2):
        at = at.select("fingerprint", F.explode(_with_neighbours(F.col("point"))).alias("point"))
    if max_bits > 2:
        at = at.distinct()
    left, right = at.withColumnRenamed("fingerprint", "a"), at.withColumnRenamed("fingerprint", "b")
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return left.join(right.hint("merge"), "point").where((F.col("a") < F.col("b")) & close).select("a", "b").distinct()


def near_duplicate_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Every row's fingerprint and group: columns ``key``, the id under its own name, ``fingerprint``, ``component_id``.

    Fingerprints that differ in ``max_bits`` bits or fewer are linked, and all
    that links connect form one group, named by its smallest id. Texts are
    compared by words, with A-Z in lower case. Null and empty texts and texts
    without words have fingerprint zero and are linked like any other. Null
    ids name a group only if it has no other id.
    """
    rows = checkpointed(fingerprints(docs, doc_id, text, shingle_words))
    linked = connected_components(linked_fingerprints(rows, max_bits))
    prints = rows.groupBy("fingerprint").agg(F.min("key.id").alias("least"), F.min("key").alias("first"))
    prints = prints.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    prints = prints.withColumn("component", F.coalesce("component", "fingerprint"))
    groups = prints.groupBy("component").agg(F.min("least").alias("component_id"), F.min(F.struct(F.col("first.id").isNull().alias("no_id"), "first"))["first"].alias("first"))
    members = prints.select("fingerprint", "component").join(groups, "component")
    return rows.join(members, "fingerprint").select("key", F.col("key.id").alias(doc_id), "fingerprint", "component_id", "first")


def drop_near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest id, all its columns unchanged."""
    groups = near_duplicate_groups(docs, doc_id, text, shingle_words, max_bits)
    kept = groups.where(F.col("key") == F.col("first")).groupBy("key").agg(F.count("*").alias("listings"))
    return keep_listed(docs, kept, doc_id, text)


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of a corpus."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
