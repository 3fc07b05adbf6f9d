"""Shards of near-equal size by histogram sort.

Documents are ordered by a hash of their text and then by id. The places
where that order is cut are found by counting exact bytes below candidate
boundaries and probing again between the closest ones; only then does one
exchange move every document to its part.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from burstline.llm.common import checkpointed, document_key, free_names
from burstline.sources.tables import read_table

#: Sort keys are pairs of longs: (hash of the text, id).
Key = tuple[int, int]
LOWEST, HIGHEST = -(2**63), 2**63 - 1


def _between(low: Key, high: Key, probes: int, ids: Key) -> set[Key]:
    """Evenly spaced keys strictly between two others; ``ids`` bounds the ids that occur."""
    width = ids[1] - ids[0] + 1
    a, b = ((h - LOWEST) * width + i - ids[0] for h, i in (low, high))
    steps = {a + (b - a) * i // (probes + 1) for i in range(1, probes + 1)} - {a, b}
    return {(k // width + LOWEST, k % width + ids[0]) for k in steps}


def _range_of(text_hash: Column, doc_id: Column, cuts: list[Key]) -> Column:
    """How many of the cuts a document lies at or above."""
    bounds = F.array(*(F.struct(F.lit(h).cast("long"), F.lit(i).cast("long")) for h, i in cuts))
    return F.size(F.filter(bounds, lambda b: b <= F.struct(text_hash, doc_id)))


def _below(sizes: DataFrame, boundaries: list[Key]) -> list[tuple[int, int]]:
    """Exact bytes and number of the documents that sort below each boundary (sorted)."""
    hashes, ids = (np.array(x, np.int64) for x in zip(*boundaries))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, len(hashes) + 1), np.int64)
        for batch in batches:
            text_hash, doc_id, size = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            slot, end = np.searchsorted(hashes, text_hash, "left"), np.searchsorted(hashes, text_hash, "right")
            for row in np.flatnonzero(end > slot):  # boundaries inside a group of equal texts
                slot[row] += np.searchsorted(ids[slot[row] : end[row]], doc_id[row], "right")
            np.add.at(totals[0], slot, size)
            np.add.at(totals[1], slot, 1)
        used = np.flatnonzero(totals[1])
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(t[used]) for t in totals)], ["slot", "bytes", "docs"])

    counted = sizes.select("text_hash", "id", "size").mapInArrow(run, "slot long, bytes long, docs long")
    sums = np.zeros((2, len(boundaries) + 1), np.int64)
    for slot, size, docs in counted.groupBy("slot").agg(F.sum("bytes"), F.sum("docs")).collect():  # a row for each boundary at most
        sums[:, slot] = size, docs
    return list(zip(*np.cumsum(sums, axis=1)[:, :-1].tolist()))


def splitters(sizes: DataFrame, parts: int, tolerance: float = 0.01, probes: int = 7) -> list[Key]:
    """Keys that cut the documents into ``parts`` ranges of near-equal bytes.

    ``sizes`` has the columns text_hash, id and size. Each cut lies within
    ``tolerance`` of a range's bytes from its ideal place, or at the closest
    place between two documents.
    """
    total, count, *ids = sizes.agg(F.sum("size"), F.count("*"), F.min("id"), F.max("id")).first()
    if not count:
        return [(LOWEST, LOWEST)] * (parts - 1)
    lowest, highest = (LOWEST, ids[0]), (HIGHEST + 1, ids[0])
    known = {lowest: (0, 0), highest: (total, count)}
    targets = [total * i / parts for i in range(1, parts)]
    wanted = _between(lowest, highest, probes * parts, ids)
    while wanted:
        probed = sorted(wanted)
        known.update(zip(probed, _below(sizes, probed)))
        keys = sorted(known)
        below = [known[k][0] for k in keys]
        wanted = set()
        for target in targets:
            at = bisect.bisect_right(below, target)
            if at == len(keys) or min(target - below[at - 1], below[at] - target) <= tolerance * total / parts:
                continue
            if known[keys[at]][1] - known[keys[at - 1]][1] > 1:
                wanted |= _between(keys[at - 1], keys[at], probes, ids)
    del known[highest]
    return [min(known, key=lambda k: (abs(known[k][0] - t), k)) for t in targets]


def assign_shards(docs: DataFrame, shards: int = 8, doc_id: str = "doc_id", text: str = "text", parts_per_shard: int = 16) -> DataFrame:
    """The documents with their ``size``, ``shard`` and ``slot``, a gapless position in the shard from 0.

    A document's size is its UTF-8 bytes and one more. Shards hold near-equal
    bytes. Equal texts stand together, and share a shard unless a cut falls
    into their group. Each shard is made of ``parts_per_shard`` ranges, so no
    task numbers a whole shard. Null texts count as empty, null ids sort
    first, and rows that repeat id and text take places of their own. Ids that
    are no whole numbers order equal texts by their hash. An empty table gives
    no rows. Columns of ``docs`` with the names of new ones are replaced.
    """
    text_hash, own_id, own_part = free_names(docs, "_text_hash", "_id", "_part")
    number = F.col(doc_id).cast("long") if isinstance(docs.schema[doc_id].dataType, IntegralType) else F.when(F.col(doc_id).isNotNull(), F.xxhash64(doc_id))
    keyed = docs.withColumns(
        {
            text_hash: document_key(doc_id, text)["text_hash"],
            own_id: F.coalesce(number, F.lit(LOWEST)),
            "size": F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1,
        }
    )
    sizes = checkpointed(keyed.select(F.col(text_hash).alias("text_hash"), F.col(own_id).alias("id"), "size"))
    cuts = splitters(sizes, shards * parts_per_shard)
    counts = dict(sizes.groupBy(_range_of(F.col("text_hash"), F.col("id"), cuts)).count().collect())  # a row for each range
    before = [sum(counts.get(p, 0) for p in range(part - part % parts_per_shard, part)) for part in range(shards * parts_per_shard)]
    keyed = keyed.withColumn(own_part, _range_of(F.col(text_hash), F.col(own_id), cuts))
    in_part = F.row_number().over(Window.partitionBy(own_part).orderBy(text_hash, own_id))
    placed = keyed.withColumns(
        {
            "shard": F.floor(F.col(own_part) / parts_per_shard).cast("int"),
            "slot": F.get(F.array(*(F.lit(n).cast("long") for n in before)), F.col(own_part)) + in_part - 1,
        }
    )
    return placed.drop(text_hash, own_id, own_part)


def write_shards(docs: DataFrame, path: str, **options) -> None:
    """Writes the documents as one folder for each shard, in slot order within each file."""
    placed = assign_shards(docs, **options)
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def shard_assignment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document of a corpus, for eight shards of near-equal bytes."""
    placed = assign_shards(read_table(spark, tables_dir, "documents"))
    text_crc32 = F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32")  # of the text as it arrives in its shard
    return placed.select("doc_id", "size", text_crc32, F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
