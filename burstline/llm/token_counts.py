"""Token counts of a corpus under a SentencePiece BPE vocabulary.

The pre-tokens of many texts are merged together: they lie one after the other
in flat arrays, and each step joins the lowest-rank pair of every pre-token at
once. Only the number of symbols left matters, so no ids are built.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstline.llm.spans import pieces
from burstline.sources.tables import read_table

#: A pre-token: its spaces and what follows up to the next space. No piece of the vocabulary crosses such a bound.
PRE_TOKEN = re.compile(" *[^ ]+| +")
#: Pre-tokens with more symbols are merged one by one with a heap, whose time grows almost linearly with length.
LONG = 256
#: Counts remembered within a task.
REMEMBERED = 1_000_000
NEVER = 2**31 - 1


@dataclass
class Merges:
    """A vocabulary as arrays: which pairs of pieces form a piece, and in which order pieces are formed."""

    characters: dict[str, int]
    pairs: np.ndarray  # left * size + right, sorted
    merged: np.ndarray  # the piece that each pair forms
    order: np.ndarray  # by piece; lower is merged first. The last entry stands for "no piece".

    @classmethod
    def load(cls, model_file: str) -> Merges:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        usable = (i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
        ids = {model.id_to_piece(i).replace("▁", " "): i for i in usable}
        if any(re.search("[^ ] ", piece) for piece in ids):
            raise ValueError("the vocabulary has pieces that go beyond a word, which this method doesn't count")
        forms = {ids[p[:i]] * size + ids[p[i:]]: n for p, n in ids.items() for i in range(1, len(p)) if p[:i] in ids and p[i:] in ids}
        # Characters that are no piece themselves can't take part in a merge: pieces are built from pieces.
        pairs = np.array(sorted(forms), np.int64)
        scores = np.array([-model.get_score(i) for i in range(size)])
        order = np.append(np.unique(scores, return_inverse=True)[1], NEVER)
        return cls({p: i for p, i in ids.items() if len(p) == 1}, pairs, np.array([forms[p] for p in pairs.tolist()], np.int64), order)

    def form(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair forms, or -1."""
        size = len(self.order) - 1
        wanted = np.where((left < 0) | (right < 0), -1, left * size + right)
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.merged[at], -1)

    def count(self, tokens: list[str]) -> list[int]:
        """The number of tokens that each pre-token (not empty) becomes."""
        lengths = np.array([len(t) for t in tokens], np.int64)
        codes = np.frombuffer("".join(tokens).encode("utf-32-le", "surrogatepass"), np.uint32)
        distinct, where = np.unique(codes, return_inverse=True)
        piece = np.array([self.characters.get(chr(c), -1) for c in distinct], np.int64)
        width = np.where(piece >= 0, 1, 1 + (distinct >= 0x80) + (distinct >= 0x800) + (distinct >= 0x10000))[where]
        symbols, starts = piece[where], np.cumsum(lengths) - lengths
        totals = np.add.reduceat(width, starts)  # unknown characters become their UTF-8 bytes
        for i in np.flatnonzero(lengths > LONG):
            totals[i] -= self._merges_of_long(symbols[starts[i] : starts[i] + lengths[i]])
        short = np.flatnonzero(lengths <= LONG)
        inside = np.repeat(lengths <= LONG, lengths)
        totals[short] -= self._merges(symbols[inside], lengths[short])
        return totals.tolist()

    def _merges(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """How often a pair is joined in each sequence of symbols."""
        joined, active = np.zeros(len(lengths), np.int64), np.arange(len(lengths))
        starts = np.cumsum(lengths) - lengths
        formed = np.full(len(symbols), -1, np.int64)  # by the pair that begins here
        formed[:-1] = self.form(symbols[:-1], symbols[1:])
        formed[starts + lengths - 1] = -1
        while len(active):
            places = np.arange(len(symbols))
            lowest = np.minimum.reduceat((self.order[formed] << 32) | places, starts)
            open_ = (lowest >> 32) < NEVER
            if not open_.all():  # drop sequences in which nothing is left to join
                kept = np.repeat(open_, lengths)
                symbols, formed, lengths, active = symbols[kept], formed[kept], lengths[open_], active[open_]
                places = (np.cumsum(kept) - 1)[lowest[open_] & 0xFFFFFFFF]
                starts = np.cumsum(lengths) - lengths
            else:
                places = lowest & 0xFFFFFFFF
            if not len(active):
                break
            joined[active] += 1
            symbols[places] = formed[places]
            kept = np.ones(len(symbols), bool)
            kept[places + 1] = False
            at_end = places + 2 == starts + lengths
            symbols, formed = symbols[kept], formed[kept]
            shift = np.arange(len(active))  # one symbol went from each earlier sequence
            places, starts, lengths = places - shift, starts - shift, lengths - 1
            following = np.minimum(places + 1, len(symbols) - 1)
            formed[places] = np.where(at_end, -1, self.form(symbols[places], symbols[following]))
            inner = places > starts
            before = places[inner] - 1
            formed[before] = self.form(symbols[before], symbols[before + 1])
        return joined

    def _merges_of_long(self, symbols: np.ndarray) -> int:
        """The same for one long sequence, with a heap of its pairs."""
        size, forms = len(self.order) - 1, self._forms()
        piece, after = symbols.tolist(), list(range(1, len(symbols) + 1))
        before, order = list(range(-1, len(symbols) - 1)), self.order
        pair = lambda i, j: forms.get(piece[i] * size + piece[j], -1) if piece[i] >= 0 and piece[j] >= 0 else -1
        heap = [(int(order[n]), i, i + 1, n, piece[i], piece[i + 1]) for i in range(len(piece) - 1) if (n := pair(i, i + 1)) >= 0]
        heapq.heapify(heap)
        joined = 0
        while heap:
            _, i, j, formed, left, right = heapq.heappop(heap)
            if piece[i] != left or piece[j] != right or after[i] != j:
                continue
            piece[i], piece[j], after[i] = formed, -2, after[j]
            joined += 1
            if after[i] < len(piece):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(piece) and (n := pair(a, b)) >= 0:
                    heapq.heappush(heap, (int(order[n]), a, b, n, piece[a], piece[b]))
        return joined

    def _forms(self) -> dict[int, int]:
        if not hasattr(self, "_pair_forms"):
            self._pair_forms = dict(zip(self.pairs.tolist(), self.merged.tolist()))
        return self._pair_forms


def count_tokens(docs: DataFrame, model_file: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """Adds the number of tokens of each text, without begin or end tokens; 0 for null and empty texts.

    Every row is counted for itself, whatever its id. A column named as
    ``into`` is replaced.
    """
    merges = docs.sparkSession.sparkContext.broadcast(Merges.load(model_file))  # as large as the vocabulary
    docs = docs.drop(into) if into in docs.columns else docs
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        for batch in batches:
            for part in pieces(batch, at):
                texts = [PRE_TOKEN.findall(" " + t.replace("▁", " ")) if t else [] for t in part.column(at).to_pylist()]
                new = list({t for tokens in texts for t in tokens if t not in known})
                if new:
                    known.update(zip(new, merges.value.count(new)))
                counts = pa.array([sum(map(known.__getitem__, tokens)) for tokens in texts], pa.int64())
                yield pa.RecordBatch.from_arrays([*part.columns, counts], [*part.schema.names, into])
                if len(known) > REMEMBERED:
                    known.clear()

    return docs.mapInArrow(run, docs.select("*", F.lit(0).cast("long").alias(into)).schema)


def token_counts_job(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, marking those beyond a context of 4096 tokens."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = count_tokens(docs, model_file)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"))
