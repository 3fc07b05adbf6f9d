"""Ranks all documents for each of many texts by the terms they share.

Documents are searched in slices. In a slice, the long posting list of a
common term is split into blocks of similar documents. Each block keeps a
summary, the highest score that any of its documents gets for every term. What
a text can score in a block is at most the sum of its terms in the summary, so
a block is skipped only if none of its documents can be among the best.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from burstline.llm.common import checkpointed
from burstline.llm.spans import Words, pieces
from burstline.sources.tables import read_table

#: Items that are searched for at a time.
ITEMS_AT_ONCE = 250
#: Documents times terms in a slice, which bounds a task's memory.
SLICE_CELLS = 12_000_000
#: Posting lists longer than this are split into blocks.
LONG_LIST = 256
#: Documents in a block, on average.
BLOCK_DOCS = 128
#: Numbers in the sketch by which documents are compared.
SKETCH = 16


def item_terms(items: DataFrame) -> DataFrame:
    """The hashed terms of each item, once each: columns ``item`` and ``term``; ``items`` has ``item`` and ``text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, 1):
                words = Words(part.column(1), letters_only=True)
                each = np.arange(len(words))
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(words.row)), pa.array(words.run_hash(each, each + 1))], ["item", "term"])

    return items.select("item", "text").mapInArrow(run, StructType([items.schema["item"]]).add("term", "long")).distinct()


def encode_documents(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """Each document's number of terms ``n``, and which of the ``known`` ones it has how often: ``terms`` and ``times``."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for part in pieces(batch, 1):
                words = Words(part.column(1), letters_only=True)
                each = np.arange(len(words))
                found = words.run_hash(each, each + 1)
                at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                hit = known[at] == found
                place, times = np.unique(words.row[hit] * len(known) + at[hit], return_counts=True)
                ends = pa.array(np.searchsorted(place, np.arange(part.num_rows + 1) * len(known)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(ends, pa.array(v.astype(np.int32))) for v in (place % len(known), times)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.diff(words.first)), *lists], ["doc", "n", "terms", "times"])

    return docs.select("doc", "text").mapInArrow(run, StructType([docs.schema["doc"]]).add("n", "long").add("terms", ArrayType(IntegerType())).add("times", ArrayType(IntegerType())))


class Slice:
    """Some documents with their scores for every term, and the blocks of the terms' posting lists."""

    def __init__(self, scores: np.ndarray):
        self.scores = scores  # whole numbers below 2**53, so sums are exact
        held = scores > 0
        sketches = scores @ np.random.default_rng(5).standard_normal((scores.shape[1], SKETCH))
        sketches /= np.maximum(np.linalg.norm(sketches, axis=1, keepdims=True), 1e-9)
        self.lists, self.blocks, summaries = {}, {}, []
        self.members: list[np.ndarray] = []
        for term in np.flatnonzero(held.any(axis=0)).tolist():
            docs = np.flatnonzero(held[:, term])
            if len(docs) <= LONG_LIST:
                self.lists[term] = docs
                continue
            centres = docs[:: BLOCK_DOCS]
            nearest = np.argmax(sketches[docs] @ sketches[centres].T, axis=1)
            docs = docs[np.argsort(nearest, kind="stable")]
            starts = np.flatnonzero(np.diff(np.sort(nearest), prepend=-1))
            self.blocks[term] = np.arange(len(self.members), len(self.members) + len(starts))
            self.members += np.split(docs, starts[1:])
            summaries.append(np.maximum.reduceat(scores[docs], starts, axis=0))
        self.summaries = np.concatenate(summaries) if summaries else np.zeros((0, scores.shape[1]))

    def best(self, terms: np.ndarray, most: int, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The documents with the highest sums over ``terms``, at most ``most``, and these sums; ties by ``order``."""
        score, seen = np.zeros(len(self.scores)), np.zeros(len(self.scores), bool)

        def add(docs: np.ndarray) -> float:
            """Scores documents, and returns what a further one must reach."""
            docs = np.unique(docs[~seen[docs]])
            seen[docs] = True
            score[docs] = self.scores[np.ix_(docs, terms)].sum(axis=1)
            return np.partition(score, -most)[-most] if len(score) >= most else 0.0

        needed = add(np.concatenate([np.zeros(0, np.int64), *(self.lists[t] for t in terms.tolist() if t in self.lists)]))
        blocks = np.concatenate([np.zeros(0, np.int64), *(self.blocks[t] for t in terms.tolist() if t in self.blocks)])
        bounds = self.summaries[np.ix_(blocks, terms)].sum(axis=1)
        ranked = np.argsort(-bounds)
        for first in range(0, len(ranked), 4):
            some = ranked[first : first + 4]
            some = some[bounds[some] >= needed]
            if not len(some):
                break
            needed = add(np.concatenate([self.members[b] for b in blocks[some]]))
        found = np.flatnonzero((score >= needed) & (score > 0))
        found = found[np.lexsort((order[found], -score[found]))][:most]
        return found, score[found].astype(np.int64)


def _search(documents: DataFrame, terms: pa.Table, item_field: StructField, most: int) -> DataFrame:
    """The best documents of every slice for the items of ``terms``."""
    items = terms.column("item").combine_chunks().dictionary_encode("encode")
    known, term = np.unique(terms.column("term").to_numpy(), return_inverse=True)
    wanted = np.split(term[np.argsort(items.indices.to_numpy(), kind="stable")], np.cumsum(np.bincount(items.indices.to_numpy()))[:-1])
    encoded = checkpointed(encode_documents(documents, known))
    rows, some, length = encoded.agg(F.count("*"), F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(known), np.int64)
    for t, n in encoded.select(F.explode("terms").alias("t")).groupBy("t").count().collect():  # one row for each known term
        holding[t] = n
    weight = np.array([math.floor(1000 * math.log((2 * some + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    size = max(1, SLICE_CELLS // len(known))
    shared = documents.sparkSession.sparkContext.broadcast((items.dictionary, wanted, weight))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, wanted, weight = shared.value

        def searched(rows: pa.Table) -> pa.RecordBatch:
            rows = rows.combine_chunks()
            n, lists = rows.column("n").to_numpy(), rows.column("terms").combine_chunks()
            doc = np.repeat(np.arange(len(n)), pc.list_value_length(lists).to_numpy())
            term, times = lists.flatten().to_numpy(), rows.column("times").combine_chunks().flatten().to_numpy().astype(np.int64)
            length_part = 50 + 50 * n * some // max(length, 1)
            scores = np.zeros((len(n), len(weight)))
            scores[doc, term] = weight[term] * (10**9 * times // (1000 * times + 20 * length_part[doc]))
            ids = rows.column("doc").combine_chunks()
            order = np.empty(len(n), np.int64)
            order[pc.sort_indices(ids, null_placement="at_start").to_numpy()] = np.arange(len(n))
            index, found = Slice(scores), []
            for item, terms in enumerate(wanted):
                docs, score = index.best(terms, most, order)
                found.append((np.full(len(docs), item), docs, score))
            item, docs, score = (np.concatenate(c) for c in zip(*found))
            return pa.RecordBatch.from_arrays([names.take(pa.array(item)), ids.take(pa.array(docs)), pa.array(score)], ["item", "doc", "score"])

        held, count = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                if count + part.num_rows > size:
                    yield searched(pa.Table.from_batches(held))
                    held, count = [], 0
                held.append(part)
                count += part.num_rows
        if count:
            yield searched(pa.Table.from_batches(held))

    schema = StructType([item_field, encoded.schema["doc"]]).add("score", "long")
    return encoded.repartition(rows // size + 1).mapInArrow(run, schema)


def best_documents(
    docs: DataFrame, items: DataFrame, most: int = 50, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The ``most`` best documents for every item: the item's id, ``rank`` from 1, the document's id and ``score``.

    Terms are runs of letters and digits; only A-Z and a-z count as the same.
    Rare terms weigh more, repeated ones count less each time, and long
    documents need more of them. Only documents that share a term are listed;
    equal scores rank by document id. Rows that repeat an item's id are one
    item with the terms of all its texts; repeated document rows are ranked
    one by one. Null texts have no terms, and empty tables give no rows.
    """
    docs = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    blocks = items.count() // ITEMS_AT_ONCE + 1
    terms = item_terms(items.select(F.col(item_id).alias("item"), F.col(item_text).alias("text")))
    terms = checkpointed(terms.withColumn("block", F.pmod(F.xxhash64("item"), F.lit(blocks))))
    found = docs.sparkSession.createDataFrame([], StructType([terms.schema["item"], docs.schema["doc"]]).add("score", "long"))
    for block in range(blocks):
        some = terms.where(F.col("block") == block).select("item", "term").toArrow()
        if len(some):
            found = found.union(_search(docs, some, terms.schema["item"], most))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= most)
    return ranked.select(F.col("item").alias(item_id), "rank", F.col("doc").alias(doc_id), "score")


def benchmark_neighbours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents of a corpus that come nearest to each benchmark item in their words."""
    return best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
