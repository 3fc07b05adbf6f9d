"""Benchmark decontamination by greedy string tiling.

Runs of words that a document shares with a benchmark item are found by
joining rolling hashes. For each document and item, the longest runs are
marked first and never overlap, so an item is recognised however its passages
were reordered. The share of the item that is marked decides.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from burstline.llm.common import document_key, free_names
from burstline.llm.spans import Words, pieces
from burstline.sources.tables import read_table

SEED_SCHEMA = StructType().add("place", "integer").add("words", "integer").add("seed", "long")


def _seeds(rows: DataFrame, seed_words: int) -> DataFrame:
    """Every run of ``seed_words`` words of each text (a shorter text is one run): ``key``, ``place``, ``words``, ``seed``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, 1):
                words = Words(part.column(1), letters_only=True)
                counts = np.diff(words.first)
                row, place = words.row, np.arange(len(words)) - words.first[words.row]
                whole = (place + seed_words <= counts[row]) | (place == 0)
                first = np.flatnonzero(whole)
                row = row[first]
                end = np.minimum(first + seed_words, words.first[row + 1])
                columns = [place[first].astype(np.int32), counts[row].astype(np.int32), words.run_hash(first, end)]
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(row)), *map(pa.array, columns)], ["key", *SEED_SCHEMA.names])

    return rows.mapInArrow(run, StructType([*rows.select("key").schema, *SEED_SCHEMA]))


def tiled_words(matches: list[tuple[int, int]], seed_words: int) -> int:
    """Words of an item that greedy string tiling covers, given where document and item share a seed.

    ``matches`` has (place in document, place in item). A run of seeds on one
    diagonal is a common passage; the longest free one is marked until none
    of at least ``seed_words`` words is left. Ties go to the earliest place
    in the item, then in the document.
    """
    diagonals: dict[int, list[int]] = {}
    for in_doc, in_item in matches:
        diagonals.setdefault(in_doc - in_item, []).append(in_item)
    runs = []
    for diagonal, places in diagonals.items():
        places.sort()
        start = previous = places[0]
        for place in places[1:]:
            if place > previous + 1:
                runs.append((start - previous - seed_words, start, diagonal))
                start = place
            previous = place
        runs.append((start - previous - seed_words, start, diagonal))
    heapq.heapify(runs)
    item_marks, doc_marks = set(), set()
    while runs:
        size, start, diagonal = heapq.heappop(runs)
        places = range(start, start - size)
        free = [p for p in places if p not in item_marks and p + diagonal not in doc_marks]
        if len(free) == len(places):
            item_marks.update(places)
            doc_marks.update(p + diagonal for p in places)
            continue
        at = 0
        for i in range(1, len(free) + 1):  # what is still free goes back in line
            if i == len(free) or free[i] != free[i - 1] + 1:
                if i - at >= seed_words:
                    heapq.heappush(runs, (at - i, free[at], diagonal))
                at = i
    return len(item_marks)


def benchmark_overlaps(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    seed_words: int = 5,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Documents that contain at least ``min_coverage`` of a benchmark item's words.

    Columns: ``key`` (see document_key), both ids under their own names,
    ``item_words`` and ``coverage``. Case and ASCII punctuation don't count.
    Items of fewer than ``seed_words`` words match whole texts only; null and
    empty texts match nothing. Rows that repeat both id and text count once.
    """
    test = _seeds(items.select(document_key(item_id, item_text).alias("key"), F.col(item_text).alias("text")), seed_words)
    test = test.select(F.col("key").alias("item"), F.col("place").alias("item_place"), F.col("words").alias("item_words"), "seed")
    seeds = _seeds(docs.select(document_key(doc_id, text).alias("key"), F.col(text).alias("text")), seed_words)
    # Whether the benchmark's seeds are broadcast is left to Spark's check of their size.
    shared = seeds.join(test, "seed").groupBy("key", "item", "item_words")
    shared = shared.agg(F.collect_set(F.struct("place", "item_place")).alias("matches"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            covered = [
                tiled_words([(m["place"], m["item_place"]) for m in matches.as_py()], min(seed_words, words.as_py()))
                for matches, words in zip(batch.column("matches"), batch.column("item_words"))
            ]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("key", "item", "item_words")), pa.array(covered, pa.int32())], ["key", "item", "item_words", "covered"]
            )

    schema = shared.drop("matches").schema.add("covered", "integer")
    tiled = shared.mapInArrow(run, schema).withColumn("coverage", F.col("covered") / F.col("item_words"))
    return tiled.where(F.col("coverage") >= min_coverage).select(
        "key", F.col("key.id").alias(doc_id), F.col("item.id").alias(item_id), "item_words", "coverage"
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents that contain no benchmark item, by the rules of benchmark_overlaps."""
    found = benchmark_overlaps(docs, items, doc_id, text, **options).select("key").distinct()
    found_id, found_hash = free_names(docs, "_found_id", "_found_hash")
    found = found.select(F.col("key.id").alias(found_id), F.col("key.text_hash").alias(found_hash))
    on = F.col(doc_id).eqNullSafe(F.col(found_id)) & (document_key(doc_id, text)["text_hash"] == F.col(found_hash))
    return docs.join(found, on, "left_anti")


def benchmark_overlaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of a corpus that contain items of the benchmark table, with the items and their coverage."""
    docs, items = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    return benchmark_overlaps(docs, items).drop("key")
