"""Token-id files: a corpus as compressed ids in document order.

A table of token ids is a Parquet folder. Each row holds a run of whole
documents: their ids, their numbers of tokens, and the coded blocks of their
token ids (see range_coder). Rows can be read in any order and by any task.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from burstline.llm import range_coder
from burstline.llm.token_ids import TokenIds
from burstline.sources.tables import read_table, run_dir

#: A row is closed once it holds this many ids, so a task's memory doesn't depend on the corpus.
ROW_IDS = 4_000_000


def write_token_ids(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, doc_id: str = "doc_id", text: str = "text") -> None:
    """Writes the token ids of every row's text, each followed by ``end_id``, in ascending order of document id.

    Null texts count as empty and have ``end_id`` alone. Null ids come first,
    and rows that repeat an id are all written. An empty table gives an empty
    one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, names, ids, held, row = TokenIds(tokenizer_file), [], [], 0, 0

        def coded() -> pa.RecordBatch:
            stream = np.concatenate(ids)
            values = (part, row, names, [len(i) for i in ids], len(stream), encoder.size, range_coder.encode(stream, encoder.size))
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, fields)], [f.name for f in fields])

        part = TaskContext.get().partitionId()
        for batch in batches:
            fields = [
                pa.field("part", pa.int32()), pa.field("row", pa.int32()), pa.field("documents", pa.list_(batch.schema.field(0).type)),
                pa.field("tokens", pa.list_(pa.int32())), pa.field("ids", pa.int64()), pa.field("vocabulary", pa.int32()), pa.field("blocks", pa.list_(pa.binary())),
            ]
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                names.append(name)
                ids.append(np.append(encoder.encode(value.as_py()), np.uint32(end_id)))
                held += len(ids[-1])
                if held >= ROW_IDS:
                    yield coded()
                    names, ids, held, row = [], [], 0, row + 1
        if ids:
            yield coded()

    rows = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"))
    ties = F.xxhash64("_text")
    in_order = rows.repartitionByRange("_id", ties).sortWithinPartitions("_id", ties)
    id_type = rows.schema["_id"].dataType.simpleString()
    schema = f"part int, row int, documents array<{id_type}>, tokens array<int>, ids long, vocabulary int, blocks array<binary>"
    in_order.mapInArrow(run, schema).write.parquet(path)


def read_token_ids(spark: SparkSession, path: str, doc_id: str = "doc_id") -> DataFrame:
    """The documents of a table of token ids: the id, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before; ``ids`` are unsigned
    little-endian 32-bit integers. A damaged block stops the job.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                part, row, documents, tokens, count, vocabulary, blocks = (c[at] for c in batch.columns)
                ids = range_coder.decode(blocks.as_py(), count.as_py(), vocabulary.as_py())
                ends = np.cumsum(tokens.values.to_numpy(), dtype=np.int64)
                held = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(np.append(0, ends * 4)), pa.py_buffer(ids)])
                for first in range(0, len(ends), 1000):
                    some = slice(first, first + 1000)
                    starts = np.append(0, ends)[:-1][some]
                    columns = [pa.repeat(part, len(starts)), pa.repeat(row, len(starts)), documents.values[some], pa.array(starts), tokens.values[some].cast(pa.int64())]
                    yield pa.RecordBatch.from_arrays([*columns, held[some].cast(pa.binary())], ["part", "row", doc_id, "start", "n_tokens", "ids"])

    stored = spark.read.parquet(path)
    parts = stored.groupBy("part").agg(F.sum("ids").alias("ids"))
    # One row for each written part.
    parts = parts.select("part", (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("before"))
    rows = stored.select("part", "row", (F.sum("ids").over(Window.partitionBy("part").orderBy("row")) - F.col("ids")).alias("in_part"))
    # One row for each written one; sent to every task, so the ids themselves stay where they are read.
    before = rows.join(parts, "part").select("part", "row", (F.col("before") + F.col("in_part")).alias("before"))
    schema = StructType().add("part", "integer").add("row", "integer").add(doc_id, stored.schema["documents"].dataType.elementType)
    documents = stored.mapInArrow(run, schema.add("start", "long").add("n_tokens", "long").add("ids", "binary"))
    return documents.join(F.broadcast(before), ["part", "row"]).select(doc_id, (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")


def token_files_job(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Writes a corpus as token ids, reads the files back, and lists every document's place and checksum."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = run_dir(spark, "token_ids")
    write_token_ids(read_table(spark, tables_dir, "documents"), path, tokenizer_file)
    return read_token_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
