"""Packs documents into as few training sequences as possible, by bin completion.

Whole sequences come from long documents as they are. For the rest only the
number of pieces of each length matters: the search fills sequences around the
longest piece left, tries fillings that no other one dominates, and cuts off
branches whose waste rules out a better packing (Korf, 2002). The plan names
lengths, not documents; Spark then deals the pieces out to its places.
"""

from __future__ import annotations

import bisect
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from burstline.llm.common import checkpointed
from burstline.llm.token_ids import TokenIds
from burstline.sources.tables import read_table

#: Pieces of one length that are numbered together.
BUCKET_ROWS = 20_000

#: A filling: the lengths in one sequence, longest first, and how many sequences are filled so.
Filling = tuple[tuple[int, ...], int]


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's token ids and ``end_id``, cut into pieces only if longer than ``capacity``; the first piece takes the remainder.

    ``ids`` are bytes: two for each id if the vocabulary allows it, else four.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenIds(tokenizer_file)
        width = "<u2" if max(encoder.size, end_id + 1) <= 1 << 16 else "<u4"
        for batch in batches:
            rows, found, cut = [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = np.append(encoder.encode(text.as_py()), np.uint32(end_id)).astype(width)
                cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append(row)
                    found.append((piece, a, b - a))
                cut.append(ids)
            if rows:
                piece, start, length = np.array(found, np.int64).T
                data = np.concatenate(cut)
                ends = np.append(0, np.cumsum(length)).astype(np.int64) * data.itemsize
                ids = pa.Array.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(data)]).cast(pa.binary())
                columns = [batch.column(0).take(pa.array(rows)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), ids]
                yield pa.RecordBatch.from_arrays(columns, names)

    rows = docs.select(F.col(doc_id), F.col(text).alias("_text"))
    schema = StructType([rows.schema[0]]).add("piece", "integer").add("start", "long").add("length", "long").add("ids", "binary")
    names = schema.names
    return rows.mapInArrow(run, schema)


def _undominated(counts: np.ndarray, room: int) -> Iterator[tuple[int, ...]]:
    """All ways to fill ``room`` from the lengths left that no other one dominates, longer pieces first.

    A filling is dominated if a piece that is left would fit as well, or
    would fit in place of a shorter one.
    """
    lengths = np.flatnonzero(counts[: room + 1]).tolist()

    def extended(filling: tuple[int, ...], below: int, room: int) -> Iterator[tuple[int, ...]]:
        fitting = min(below, bisect.bisect_right(lengths, room))
        for at in range(fitting - 1, -1, -1):
            length = lengths[at]
            for times in range(min(int(counts[length]), room // length), 0, -1):
                yield from extended(filling + (length,) * times, at, room - times * length)
        if not fitting:
            left = [n for n in lengths if counts[n] > filling.count(n)]
            swaps = (left[i] - n for n in {0, *filling} if (i := bisect.bisect_right(left, n)) < len(left))
            if all(more > room for more in swaps):
                yield filling

    return extended((), len(lengths), room)


def _fillings(counts: np.ndarray, room: int) -> Iterator[tuple[int, ...]]:
    """The same fillings, but those first that a quick look finds to waste the least."""
    likely = _likely_fillings(counts, room)
    yield from likely
    yield from (f for f in _undominated(counts, room) if f not in likely)


def _likely_fillings(counts: np.ndarray, room: int, most: int = 4) -> list[tuple[int, ...]]:
    """Some ways to fill ``room``, least waste first: up to three pieces are chosen together, any more by best fit."""
    lengths = np.flatnonzero(counts[: room + 1])
    if not len(lengths):
        return [()]
    fits = np.zeros(room + 1, np.int64)  # the longest length left that fits into each room
    fits[lengths] = lengths
    fits = np.maximum.accumulate(fits)
    second = fits[room - lengths]
    third = fits[room - lengths - second]
    options = np.stack([np.append(lengths, lengths[-1:]), np.append(second, 0), np.append(third, 0)])
    options = np.sort(options, axis=0)[::-1]
    one, two, three = options  # a length taken more than once must be there as often
    enough = (one != two) | (counts[one] >= 2 + (two == three))
    enough &= (two != three) | (two == 0) | (counts[two] >= 2)
    waste = room - options.sum(axis=0)
    order = np.lexsort((-options[0], (options > 0).sum(axis=0), waste))
    found = dict.fromkeys(tuple(f for f in options[:, i].tolist() if f) for i in order[enough[order]][: 4 * most])
    ways = []
    for lengths in found:
        room_left, left = room - sum(lengths), counts.copy()
        np.subtract.at(left, list(lengths), 1)
        while room_left and len(fitting := np.flatnonzero(left[: room_left + 1])):  # best fit for whatever room is left
            lengths += (int(fitting[-1]),)
            left[fitting[-1]] -= 1
            room_left -= int(fitting[-1])
        ways.append((room_left, len(lengths), tuple(sorted(lengths, reverse=True))))
    return [lengths for _, _, lengths in sorted(set(ways))][:most]


def _best_fit(counts: np.ndarray, capacity: int) -> list[Filling]:
    """Best-fit decreasing: each piece, longest first, goes where it leaves the least room. Equal sequences are filled together."""
    rooms: dict[int, list[Filling]] = {}
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            room = min((r for r, fillings in rooms.items() if r >= length and fillings), default=capacity)
            filling, times = rooms[room].pop() if rooms.get(room) else ((), left)
            taken = min(room // length, left)
            used = min(times, left // taken)
            if times > used and filling:
                rooms[room].append((filling, times - used))
            rooms.setdefault(room - taken * length, []).append((filling + (length,) * taken, used))
            left -= taken * used
    return [filling for fillings in rooms.values() for filling in fillings]


def _branches(left: np.ndarray, longest: int, fillings: Iterator[tuple[int, ...]]) -> Iterator[Filling]:
    """Each filling around the longest piece, as often as the pieces left allow, and once."""
    for rest in fillings:
        filling = (longest, *rest)
        lengths, need = np.unique(filling, return_counts=True)
        times = int((left[lengths] // need).min())
        yield filling, times
        if times > 1:
            yield filling, 1


def plan_fillings(counts: np.ndarray, capacity: int, max_nodes: int = 5_000) -> list[Filling]:
    """Fillings that place ``counts[length]`` pieces of every length into as few sequences as the search finds.

    The best-fit packing is the first incumbent. The search looks for a better
    one while the waste so far leaves room for it. It ends when the bound that
    no packing can beat is met, when every branch has been tried or cut off,
    so that no packing is better, or after ``max_nodes`` steps.
    """
    total = int((counts * np.arange(len(counts))).sum())
    bound = max(-(-total // capacity), int(counts[capacity // 2 + 1 :].sum()))
    best = _best_fit(counts, capacity)
    fewest = sum(times for _, times in best)
    # Each entry: pieces left, waste so far, fillings so far, fillings still to try.
    stack = [(counts.copy(), 0, None, None)]
    for _ in range(max_nodes):
        if not stack or fewest <= bound:
            break
        left, waste, done, options = stack.pop()
        if waste > (fewest - 1) * capacity - total:
            continue
        present = np.flatnonzero(left)
        if not len(present):  # the waste allows fewer sequences than the incumbent has
            best = []
            while done:
                filling, done = done
                best.append(filling)
            fewest = sum(times for _, times in best)
            continue
        longest = int(present[-1])
        if options is None:
            after = left.copy()
            after[longest] -= 1
            options = _branches(left, longest, _fillings(after, capacity - longest))
        branch = next(options, None)
        if branch is None:
            continue
        stack.append((left, waste, done, options))
        filling, times = branch
        lengths, need = np.unique(filling, return_counts=True)
        after = left.copy()
        after[lengths] -= need * times
        stack.append((after, waste + times * (capacity - sum(filling)), ((filling, times), done), None))
    return best


def _places(plan: list[Filling]) -> tuple[np.ndarray, ...]:
    """For each run of equal places: length, first rank among pieces of that length, first sequence, offset."""
    rank: dict[int, int] = {}
    rows, sequence = [], 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            rows.append((length, rank.get(length, 0), sequence, offset))
            rank[length] = rank.get(length, 0) + times
            offset += length
        sequence += times
    return tuple(np.array(c, np.int64) for c in zip(*sorted(rows))) or (np.zeros(0, np.int64),) * 4


def _listed_ids(pieces: pa.RecordBatch) -> pa.ListArray:
    """The ids of each piece, from their bytes."""
    ids, length = pieces.column("ids").cast(pa.large_binary()), pieces.column("length").to_numpy()
    cuts = np.frombuffer(ids.buffers()[1], np.int64)[ids.offset : ids.offset + len(ids) + 1]
    data = np.frombuffer(ids.buffers()[2], np.uint8)[cuts[0] : cuts[-1]]
    data = data.view(f"<u{len(data) // length.sum()}").astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(length)), pa.int32()), pa.array(data))


def _checksums(ids: pa.ListArray) -> pa.Array:
    """The checksum of each piece's ids as little-endian 32-bit integers."""
    data, cuts = ids.values.to_numpy().astype("<i4", copy=False), ids.offsets.to_numpy()
    return pa.array([zlib.crc32(data[a:b]) for a, b in zip(cuts, cuts[1:])], pa.int64())


def pack_pieces(pieces: DataFrame, capacity: int = 1024, checksums: bool = False) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Every row is a piece of its own, repeated rows too. ``ids``, if there are
    any, come as bytes (see token_pieces) and are returned as numbers, or with
    ``checksums`` as their checksum, ``ids_crc32``. An empty table gives no rows.
    """
    stored = checkpointed(pieces)
    buckets = np.ones(capacity + 1, np.int64)
    for length, count in stored.groupBy("length").count().collect():  # one row for each length
        buckets[length] += count // BUCKET_ROWS
    order = F.xxhash64(*(c for c in stored.columns if c != "ids"))
    pieces = stored.withColumn("_bucket", F.pmod(order, F.get(F.lit(buckets.tolist()), F.col("length").cast("int"))))
    # One row for each length, and one more for so many pieces of it.
    sizes = pieces.groupBy("length", "_bucket").count().toPandas().sort_values(["length", "_bucket"])
    counts = np.zeros(capacity + 1, np.int64)
    np.add.at(counts, sizes["length"].to_numpy(), sizes["count"].to_numpy())
    before = {(n, b): c for n, b, c in zip(sizes["length"], sizes["_bucket"], sizes.groupby("length")["count"].cumsum() - sizes["count"])}
    length, first, sequence, offset = _places(plan_fillings(counts, capacity))
    starts = (length << 48) + first

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sizes, bucket, rank = (batch.column(c).to_numpy() for c in ("length", "_bucket", "_rank"))
            rank = rank - 1 + np.fromiter((before[k] for k in zip(sizes.tolist(), bucket.tolist())), np.int64, len(rank))
            at = np.searchsorted(starts, (sizes << 48) + rank, "right") - 1
            added = {"sequence_id": pa.array(sequence[at] + rank - first[at]), "offset": pa.array(offset[at])}
            if "ids" in batch.schema.names:
                ids = _listed_ids(batch)
                added |= {"ids_crc32": _checksums(ids)} if checksums else {"ids": ids}
            yield pa.RecordBatch.from_arrays([added[c] if c in added else batch.column(c) for c in schema.names], schema.names)

    schema = StructType([stored.schema[c] for c in stored.columns if c != "ids"])
    if "ids" in stored.columns:
        schema = schema.add("ids_crc32", "long") if checksums else schema.add("ids", ArrayType(IntegerType()))
    schema = schema.add("sequence_id", "long").add("offset", "long")
    ids = [F.xxhash64("ids")] if "ids" in stored.columns else []  # tells repeated ids with different texts apart
    # The rank of a piece in its length is dealt out by bucket, so no length is numbered in one task.
    ranked = pieces.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_bucket").orderBy(order, *ids)).cast("long"))
    return ranked.mapInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2, doc_id: str = "doc_id", text: str = "text", checksums: bool = False) -> DataFrame:
    """The pieces of all documents with their token ids and places in the packed sequences.

    Columns: the id, ``piece``, ``start``, ``length``, ``ids``,
    ``sequence_id`` and ``offset``. A sequence is the ids of its pieces in
    the order of their offsets. Null and empty texts are one piece that holds
    ``end_id`` alone. With ``checksums``, ``ids_crc32`` stands for the ids.
    """
    return pack_pieces(token_pieces(docs, tokenizer_file, capacity, end_id, doc_id, text), capacity, checksums)


def packed_documents_job(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """The place of every document of a corpus in training sequences of 1024 tokens, with a checksum of the ids that stand there."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file, checksums=True)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
