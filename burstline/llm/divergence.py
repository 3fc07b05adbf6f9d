"""Compares the word use of sources within each language.

Every source's word counts form a segment tree over the language's terms.
Equal subtrees are one node, whatever source or place they come from, so
sources that share stretches of counts, zeros above all, share their nodes.
Two sources are compared by walking down both trees at once; a pair of nodes
that comes up in several places is walked once and counted as often.

Terms are dealt out in parts, each with a tree of its own for every source,
so no task holds a language's whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from burstline.llm.common import checkpointed
from burstline.llm.spans import Words, pieces
from burstline.sources.tables import read_table

#: Terms in a part, on average.
PART_TERMS = 4096
#: Pairs of sources that are compared at a time.
PAIRS_AT_ONCE = 200
#: Probabilities are whole numbers of this fraction of one.
SCALE = 10**9

_ROW_BASE, _GROUP_BASE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def count_terms(docs: DataFrame) -> DataFrame:
    """The terms of each language and source, with their occurrences ``n`` and the number of ``docs`` that hold them.

    ``docs`` has the columns ``lang``, ``source`` and ``text``. Counts are
    added up within each batch of texts before they are shuffled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, 2, 8 << 20):
                words, groups = Words(part.column(2), letters_only=True, digits=False), {}
                if not len(words):
                    continue
                group = np.array([groups.setdefault(g, len(groups)) for g in zip(part.column(0).to_pylist(), part.column(1).to_pylist())], np.uint64)
                each = np.arange(len(words))
                term = words.run_hash(each, each + 1).view(np.uint64)
                _, at, n = np.unique(term + words.row.astype(np.uint64) * _ROW_BASE, return_index=True, return_counts=True)  # each text's terms
                _, first, held = np.unique(term[at] + group[words.row[at]] * _GROUP_BASE, return_index=True, return_inverse=True)
                which = at[first]
                row = pa.array(words.row[which])
                counts = [pa.array(np.bincount(held, n).astype(np.int64)), pa.array(np.bincount(held))]
                yield pa.RecordBatch.from_arrays([part.column(0).take(row), part.column(1).take(row), words.spelled(which), *counts], ["lang", "source", "term", "n", "docs"])

    found = docs.select("lang", "source", "text").mapInArrow(run, "lang string, source string, term string, n long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def probability(count: np.ndarray, total: np.ndarray | int, terms: int) -> np.ndarray:
    """1 + floor(SCALE * (count + 2) / (total + 2 * terms)), exact for totals up to 9 * 10**15."""
    rest, all_of_it = np.asarray(count, np.int64) + 2, np.asarray(total, np.int64) + 2 * terms
    found = np.zeros_like(rest)
    for _ in range(3):  # long division, three digits a step
        rest = rest * 1000
        found, rest = found * 1000 + rest // all_of_it, rest % all_of_it
    return found + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


class CountTrees:
    """The segment trees of many rows of counts, with each different subtree stored once.

    ``levels`` has the children of every level's nodes, from the leaves' parents up;
    ``roots`` the top node of each row, and ``leaves`` the count of each leaf, -1 for padding.
    """

    def __init__(self, counts: np.ndarray):
        width = 1 << max(0, counts.shape[1] - 1).bit_length()
        padded = np.full((len(counts), width), -1, np.int64)
        padded[:, : counts.shape[1]] = counts
        self.leaves, nodes = np.unique(padded, return_inverse=True)
        nodes = nodes.reshape(padded.shape)
        self.levels = []
        while nodes.shape[1] > 1:
            found, named = np.unique((nodes[:, ::2] << 32) + nodes[:, 1::2], return_inverse=True)
            self.levels.append((found >> 32, found & 0xFFFFFFFF))
            nodes = named.reshape(len(counts), -1)
        self.roots = nodes[:, 0]

    def distances(self, a: np.ndarray, b: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
        """The distance of rows ``a[i]`` and ``b[i]``, for each i, over all terms of the trees."""
        pair, left, right, times = np.arange(len(a)), self.roots[a], self.roots[b], np.ones(len(a), np.int64)
        for first, second in reversed(self.levels):
            pair, times = np.tile(pair, 2), np.tile(times, 2)
            left, right = np.append(first[left], second[left]), np.append(first[right], second[right])
            order = np.lexsort((right, left, pair))
            pair, left, right, times = pair[order], left[order], right[order], times[order]
            new = np.flatnonzero(np.append(True, (pair[1:] != pair[:-1]) | (left[1:] != left[:-1]) | (right[1:] != right[:-1])))
            pair, left, right, times = pair[new], left[new], right[new], np.add.reduceat(times, new)
        p, q = self.leaves[left], self.leaves[right]
        some = p >= 0  # padding stands in the same places of all rows
        pair, p, q = pair[some], probability(p[some], totals[a[pair[some]]], terms), probability(q[some], totals[b[pair[some]]], terms)
        found = np.zeros(len(a), np.int64)
        np.add.at(found, pair, distance(p, q) * times[some])
        return found


def _compare(top: int):
    """Compares all sources of a language over one part of its terms."""
    def run(terms: pa.Table, groups: pa.Table) -> pa.Table:
        lang, names = groups.column("lang")[0].as_py() if len(groups) else None, groups.column("source").to_pylist()
        rows: list[tuple] = []
        if len(terms):
            totals, vocabulary = groups.column("total").to_numpy(), groups.column("terms")[0].as_py()
            # Terms of like frequency side by side make more equal subtrees.
            terms = terms.sort_by([("n", "descending"), ("term", "ascending")])
            spelled, place = terms.column("term").to_pylist(), {name: i for i, name in enumerate(names)}
            counts = np.zeros((len(names), len(spelled)), np.int64)
            for at, sources in enumerate(terms.column("sources").to_pylist()):
                for s in sources:
                    counts[place[s["source"]], at] = s["n"]
            trees = CountTrees(counts)
            for i in range(len(names)):
                for start in range(i + 1, len(names), PAIRS_AT_ONCE):
                    others = np.arange(start, min(start + PAIRS_AT_ONCE, len(names)))
                    for j, value in zip(others, trees.distances(np.full(len(others), i), others, totals, vocabulary).tolist()):
                        rows += [(names[i], "pair", names[j], value), (names[j], "pair", names[i], value)]
            in_order = np.argsort(np.argsort(np.array([t.encode() for t in spelled], object)))
            usual = probability(terms.column("n").to_numpy(), groups.column("lang_total")[0].as_py(), vocabulary)
            for name, count, total in zip(names, counts, totals):
                own = probability(count, total, vocabulary)
                more = np.flatnonzero((count > 0) & (own > usual))
                value = distance(own[more], usual[more])
                for at in np.lexsort((in_order[more], -value))[:top]:
                    rows.append((name, "term", spelled[more[at]], int(value[at])))
        source, part, item, value = zip(*rows) if rows else ((),) * 4
        columns = [pa.array([lang] * len(rows), pa.string()), pa.array(source, pa.string()), pa.array(part, pa.string()), pa.array(item, pa.string()), pa.array(value, pa.int64())]
        return pa.Table.from_arrays(columns, ["lang", "source", "part", "item", "value"])

    return run


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", least_docs: int = 10, top: int = 10) -> DataFrame:
    """How far each source's word use is from that of the language's other sources, and which terms stand out.

    Terms are runs of letters, in lower case as far as they are ASCII, found
    in at least ``least_docs`` documents of the language. Columns: ``lang``,
    ``source``, ``part``, ``item``, ``value`` and ``rank``. In part ``pair``,
    items are all other sources of the language with the distance to them; in
    part ``term``, the ``top`` terms that the source uses more than the
    language does. Greater values rank first, equal ones by item. Null
    languages, sources and texts count as empty text. Sources without terms
    are compared like all others; an empty table gives no rows.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"), (text, "text"))))
    kept = count_terms(docs).groupBy("lang", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources")  # one entry for each source
    )
    kept = checkpointed(kept.where(F.col("docs") >= least_docs).drop("docs"))
    parts = kept.count() // PART_TERMS + 1
    totals = kept.select("lang", F.explode("sources").alias("s")).groupBy("lang", "s.source").agg(F.sum("s.n").alias("total"))
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = checkpointed(groups.fillna(0))
    in_parts = groups.where("terms > 0").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    terms = kept.withColumn("part", F.pmod(F.xxhash64("term"), F.lit(parts).cast("long")))
    schema = "lang string, source string, part string, item string, value long"
    compared = terms.groupBy("lang", "part").cogroup(in_parts.groupBy("lang", "part")).applyInArrow(_compare(top), schema)
    # Languages without terms have pairs too, at no distance.
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.join(others, "lang").where("source <> item").select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    summed = compared.union(pairs).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return summed.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= top))


def source_divergence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distances of all sources of a corpus within each language, and the terms that mark them."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
