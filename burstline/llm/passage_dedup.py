"""Removal of passages that repeat across a corpus, by sliding spans of sentences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from burstline.llm.common import checkpointed, document_key
from burstline.llm.spans import Words, pieces
from burstline.sources.tables import read_table

SPAN_SCHEMA = StructType().add("span_start", "integer").add("span_end", "integer").add("span_hash", "long")
#: Tasks that share the copies of a very common span.
PARTS = 64


def _sentence_starts(words: Words) -> np.ndarray:
    """Marks the words that open a sentence.

    These are a text's first word, words after ``.``, ``!``, ``?`` or a line
    break, and capitalised words: a passage that was pasted into the middle of
    a sentence then has sentence bounds of its own.
    """
    opens = np.zeros(len(words) + 1, bool)
    opens[words.first] = True
    data = words.data
    opens[1:-1] |= np.isin(data[words.end[:-1] - 1], [33, 46, 63])
    breaks = np.concatenate(([0], np.cumsum(data == 10)))
    opens[1:-1] |= breaks[words.start[1:]] > breaks[words.end[:-1]]
    head = data[words.start]
    after = data[np.minimum(words.start + 1, len(data) - 1)] if len(data) else head
    opens[:-1] |= ((head >= 65) & (head <= 90)) | ((head == 0xC3) & (after >= 0x80) & (after <= 0x9E))
    return opens


def sentence_spans(texts: pa.Array, sentences: int, min_words: int) -> dict[str, np.ndarray]:
    """The shortest runs of at least ``sentences`` sentences and ``min_words`` words, from each sentence on and up to each sentence's end.

    Gives each run's row, byte offsets in its text and hash. Together the
    runs inside a passage that is long enough cover all of its sentences.
    """
    words = Words(texts)
    starts = np.flatnonzero(_sentence_starts(words)[:-1])
    bounds, each = np.concatenate((starts, [len(words)])), np.arange(len(starts))
    after = np.maximum(each + sentences, np.searchsorted(bounds, starts + min_words))  # the bound where a sentence's run ends
    before = np.minimum(each + 1 - sentences, np.searchsorted(bounds, bounds[1:] - min_words, "right") - 1)  # and where the run up to its end begins
    runs = np.concatenate((np.stack((each, after), 1), np.stack((before, each + 1), 1)))
    runs = runs[(runs[:, 0] >= 0) & (runs[:, 1] <= len(starts))]
    runs = runs[words.row[bounds[runs[:, 0]]] == words.row[bounds[runs[:, 1]] - 1]]  # within one text
    runs = np.unique(runs[:, 0] * (len(starts) + 1) + runs[:, 1])
    first, end = (bounds[i] for i in np.divmod(runs, len(starts) + 1))
    row = words.row[first]
    return {
        "row": row,
        "span_start": words.start[first] - words.text_start[row],
        "span_end": words.end[end - 1] - words.text_start[row] if len(end) else end,
        "span_hash": words.run_hash(first, end),
    }


def repeated_spans(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", sentences: int = 2, min_words: int = 20
) -> DataFrame:
    """The spans of sentences that stand earlier in the corpus, merged where they touch or overlap.

    Spans are ordered by document id (null first) and place; the first of
    equal spans stays. Columns: ``key``, the id under its own name,
    ``span_start`` and ``span_end`` (UTF-8 byte offsets), ``first_id`` (a
    document where the passage stays). Null and empty texts, and texts
    shorter than a span, have none. Of rows that repeat both id and text, the
    spans are given once.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, 1):
                found = sentence_spans(part.column(1), sentences, min_words)
                keys = part.column(0).take(pa.array(found.pop("row")))
                columns = [pa.array(v, pa.int64() if n == "span_hash" else pa.int32()) for n, v in found.items()]
                yield pa.RecordBatch.from_arrays([keys, *columns], ["key", *found])

    rows = docs.select(document_key(doc_id, text).alias("key"), F.col(text).alias("text"))
    schema = StructType([*rows.select("key").schema, *SPAN_SCHEMA])
    spans = rows.mapInArrow(run, schema)
    counts = checkpointed(spans.groupBy("span_hash").agg(F.count("*").alias("n")).where("n > 1"))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    # Fewer than a thousand spans can each make up over a thousandth of all; their copies are joined in parts.
    common = F.broadcast(counts.where(F.col("n") * 1000 > total).select("span_hash", F.lit(PARTS).alias("parts")))
    in_parts = [rows.join(common, "span_hash", "left").withColumn("parts", F.coalesce("parts", F.lit(1))) for rows in (spans, counts)]
    every_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    spans = in_parts[0].withColumn("part", F.pmod(F.xxhash64("key", "span_start"), "parts").cast("int"))
    shared = checkpointed(spans.join(in_parts[1].select("span_hash", every_part), ["span_hash", "part"]).distinct())
    first = shared.groupBy("span_hash", "parts").agg(F.min(F.struct("key", "span_start")).alias("first"))
    first = first.select("span_hash", "first", every_part)
    repeats = shared.join(first, ["span_hash", "part"]).where(F.struct("key", "span_start") > F.col("first"))
    # One document's repeated spans are sorted together; no group is larger than a document.
    in_order = Window.partitionBy("key").orderBy("span_start", "span_end")
    before = F.max("span_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = repeats.withColumn("opens", F.when(F.col("span_start") <= before + 1, 0).otherwise(1))
    passages = apart.withColumn("passage", F.sum("opens").over(in_order)).groupBy("key", "passage")
    merged = passages.agg(F.min("span_start").alias("span_start"), F.max("span_end").alias("span_end"), F.min("first.key.id").alias("first_id"))
    return merged.select("key", F.col("key.id").alias(doc_id), "span_start", "span_end", "first_id")


def split_repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", sentences: int = 2, min_words: int = 20) -> DataFrame:
    """The documents without their repeated spans, which ``removed`` lists in order (null if there are none).

    Each entry has ``span_start``, ``span_end`` and ``first_id``, as in
    repeated_spans. Texts that have none, null ones included, stay as they
    are. A column of ``docs`` named ``removed`` is replaced.
    """
    spans = repeated_spans(docs, doc_id, text, sentences, min_words).groupBy("key")
    spans = spans.agg(F.array_sort(F.collect_list(F.struct("span_start", "span_end", "first_id"))).alias("_spans"))
    spans = spans.select(F.col("key.id").alias("_span_id"), F.col("key.text_hash").alias("_span_hash"), "_spans")
    on = F.col(doc_id).eqNullSafe(F.col("_span_id")) & (document_key(doc_id, text)["text_hash"] == F.col("_span_hash"))
    content = F.encode(text, "UTF-8")
    kept = F.transform(
        F.sequence(F.lit(0), F.size("_spans")),
        lambda i: F.substring(
            content,
            F.when(i == 0, 1).otherwise(F.get("_spans", i - 1)["span_end"] + 1),
            F.when(i == F.size("_spans"), F.length(content)).otherwise(F.get("_spans", i)["span_start"])
            - F.when(i == 0, 0).otherwise(F.get("_spans", i - 1)["span_end"]),
        ),
    )
    cleaned = F.when(F.col("_spans").isNull(), F.col(text)).otherwise(F.decode(F.unhex(F.array_join(F.transform(kept, F.hex), "")), "UTF-8"))
    joined = docs.join(spans, on, "left").withColumn(text, cleaned)
    return joined.select(*(c for c in docs.columns if c != "removed"), F.col("_spans").alias("removed"))


def remove_repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", sentences: int = 2, min_words: int = 20) -> DataFrame:
    """The documents without their repeated spans, with the columns they had."""
    rest = docs.select(*(F.col(c).alias("_removed" if c == "removed" else c) for c in docs.columns))
    cleaned = split_repeated_spans(rest, doc_id, text, sentences, min_words)
    return cleaned.select(*(F.col("_removed" if c == "removed" else c).alias(c) for c in docs.columns))


def cleaned_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of a corpus without the passages that repeat earlier ones, and where those were and still stand."""
    return split_repeated_spans(read_table(spark, tables_dir, "documents")).select("doc_id", "text", "removed")
