"""Toxicity scores by weak supervision.

Words and word stems that stand out in documents labelled as toxic become
voters. A generative model of their votes estimates how accurate each voter is
and which ones depend on each other, without looking at the labels again. A
linear classifier then learns from the labels that this model infers.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstline.llm.common import checkpointed
from burstline.sources.tables import read_table

WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the stems that can vote.
STEMS = range(3, 8)
#: The probability that a document without any vote is toxic.
SILENT = 0.01
#: Words remembered within a task.
REMEMBERED = 1_000_000


def marks(word: str) -> list[str]:
    """What a lower-case word may be recognised by: its stems, and the whole word with a final ``$``."""
    return [word[:n] for n in STEMS if n <= len(word)] + [word + "$"]


def _present(text: str | None, known: dict[str, tuple[int, ...]], places: dict[str, int]) -> set[int]:
    """The places of all marks that a text has; ``known`` remembers those of each word."""
    if len(known) > REMEMBERED:
        known.clear()
    found: set[int] = set()
    for word in set(WORD.findall((text or "").lower())):
        hits = known.get(word)
        if hits is None:
            hits = known[word] = tuple(places[m] for m in marks(word) if m in places)
        if hits:
            found.update(hits)
    return found


@dataclass
class ToxicityModel:
    """A linear classifier over the marks that are present in a text."""

    weights: dict[str, float]
    bias: float


def find_voters(examples: DataFrame, most: int = 512, coverage: float = 0.01, precision: float = 0.95) -> dict[str, float]:
    """Marks that stand out in toxic examples, each with the share of toxic ones among those that have it.

    ``examples`` has ``text`` and ``toxic`` (0 or 1). A voter occurs in at
    least three toxic examples and ``coverage`` of them, and ``precision`` of
    the examples that have it are toxic.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                counts[toxic].update({m for w in set(WORD.findall((text or "").lower())) for m in marks(w)})
            for toxic, found in enumerate(counts):
                if found:
                    rows = [pa.array(list(found)), pa.array(list(found.values()), pa.int64())]
                    yield pa.RecordBatch.from_arrays([*rows, pa.repeat(pa.scalar(toxic, pa.int32()), len(found))], ["mark", "n", "toxic"])
                    found.clear()

    sizes = dict(examples.groupBy("toxic").count().collect())
    if not sizes.get(1) or not sizes.get(0):
        return {}
    counted = examples.select("text", "toxic").mapInArrow(run, "mark string, n long, toxic int").groupBy("mark")
    hits, others = F.col("hits") + 0.5, F.col("others") + 0.5
    odds = F.log(hits / (sizes[1] + 1 - hits)) - F.log(others / (sizes[0] + 1 - others))
    counted = counted.agg(*(F.sum(F.when(F.col("toxic") == t, F.col("n")).otherwise(0)).alias(n) for t, n in ((1, "hits"), (0, "others"))))
    # The lower end of the odds ratio's confidence interval, so that rare words need more than luck.
    sure = counted.withColumn("sure", odds - 2 * F.sqrt(1 / hits + 1 / others)).where((F.col("sure") > 2) & (F.col("hits") >= precision * (F.col("hits") + F.col("others"))))
    sure = sure.where(F.col("hits") >= max(3, coverage * sizes[1]))
    rows = {r["mark"]: r for r in sure.orderBy(F.desc("sure"), "mark").limit(8 * most).collect()}
    best = {m: r["sure"] for m, r in rows.items()}
    # A mark adds nothing if a shorter stem of it is as telling.
    apart = [m for m in best if not any(best.get(m[:n], -1) >= best[m] for n in STEMS if n < len(m))]
    return {m: (rows[m]["hits"] + 0.5) / (rows[m]["hits"] + rows[m]["others"] + 1) for m in apart[:most]}


def infer_labels(votes: np.ndarray, accuracy: np.ndarray, rounds: int = 20) -> np.ndarray:
    """The probability that each row is toxic, from its votes (rows by voters, 0 or 1).

    A latent class decides how often each voter speaks up; one that stays
    silent abstains and is no evidence. Each voter may also depend on one
    other; the tree of dependences that explains most is chosen by mutual
    information within the classes. Fitted by expectation maximisation,
    beginning with the first guess of each voter's ``accuracy``.
    """
    voters = votes.shape[1]
    votes = votes.astype(np.float64)
    silent = ~votes.any(axis=1)
    toxic = np.where(silent, SILENT, (votes * accuracy).max(axis=1))
    parent = np.full(voters, -1)
    for step in range(rounds):
        classes = np.stack([1 - toxic, toxic])
        sizes = classes.sum(axis=1) + 1
        both = np.stack([(votes * c[:, None]).T @ votes for c in classes]) + 0.01  # pairs of votes, by class
        alone = np.clip(np.stack([c @ votes for c in classes]) + 0.02, None, sizes[:, None] - 0.02)
        if step in (1, 5):
            parent = _dependences(both, alone, sizes)
        chances = []
        for c in (0, 1):
            with_parent = both[c][np.arange(voters), parent]
            given = np.where(parent >= 0, with_parent / alone[c][parent], alone[c] / sizes[c])
            without = np.where(parent >= 0, (alone[c] - with_parent) / (sizes[c] - alone[c][parent]), given)
            chances.append(np.log(np.clip(np.where(votes[:, parent] > 0, given, without), 1e-5, 1)))
        # No voter is worse than chance; without this, the classes could come to mean something else, such as a language.
        odds = np.log(sizes[1] / sizes[0]) + (votes * np.maximum(chances[1] - chances[0], 0)).sum(axis=1)
        toxic = np.where(silent, SILENT, 1 / (1 + np.exp(-np.clip(odds, -50, 50))))
    return toxic


def _dependences(both: np.ndarray, alone: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Each voter's parent in the maximum spanning tree over mutual information given the class; -1 for none."""
    information = np.zeros(both.shape[1:])
    for c in (0, 1):
        a, b, n = alone[c][:, None], alone[c][None, :], sizes[c]
        for joint, product in ((both[c], a * b), (a - both[c], a * (n - b)), (b - both[c], (n - a) * b), (n - a - b + both[c], (n - a) * (n - b))):
            joint = np.maximum(joint, 1e-9)
            information += joint * np.log(joint * n / product)
    parent, reached = np.full(len(information), -1), np.zeros(len(information), bool)
    best = information[0].copy()
    source = np.zeros(len(information), int)
    reached[0] = True
    while not reached.all():
        new = int(np.argmax(np.where(reached, -np.inf, best)))
        parent[new], reached[new] = source[new], True
        closer = information[new] > best
        best[closer], source[closer] = information[new][closer], new
    return parent


def _fit_linear(votes: np.ndarray, labels: np.ndarray, penalty: float = 0.01) -> np.ndarray:
    """Logistic regression on soft labels by Newton steps; the last weight is the bias."""
    inputs = np.hstack([votes, np.ones((len(votes), 1))]).astype(np.float64)
    weights, ridge = np.zeros(inputs.shape[1]), np.full(inputs.shape[1], penalty)
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (labels - chance) - ridge * weights
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic", max_rows: int = 20_000) -> ToxicityModel:
    """Learns from about ``max_rows`` labelled documents, chosen by a hash of their ids.

    Copies, near ones included, count once, null ids and null labels not at all, and an id
    with several labels has their majority. Without examples of both kinds,
    every text scores as not toxic.
    """
    labels = labels.where(F.col(doc_id).isNotNull()).groupBy(F.col(doc_id).alias("_labelled")).agg(F.avg(label).alias("toxic")).where("toxic is not null")
    share = max_rows / max(labels.count(), max_rows)
    labels = labels.where(F.pmod(F.xxhash64("_labelled"), F.lit(1_000_000)) < share * 1_000_000)
    examples = docs.select(F.col(doc_id).alias("_labelled"), F.col(text).alias("text")).join(F.broadcast(labels), "_labelled")
    # Texts with the same least word hashes are nearly the same; a large group of them must not make its own words voters.
    words = F.array_distinct(F.transform(F.split("text", r"\s+"), lambda w: F.xxhash64(w)))
    examples = examples.groupBy(F.slice(F.array_sort(words), 1, 8).alias("_words")).agg(F.first("text").alias("text"), (F.avg("toxic") >= 0.5).cast("int").alias("toxic"))
    examples = checkpointed(examples.select("text", "toxic"))
    voters = find_voters(examples)
    if not voters:
        return ToxicityModel({}, -5.0)
    places = {m: i for i, m in enumerate(voters)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[int, ...]] = {}
        for batch in batches:
            found = [sorted(_present(t, known, places)) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32()))], ["votes"])

    cast = examples.select("text").mapInArrow(run, "votes array<int>").toArrow().column("votes").to_pylist()  # about max_rows short lists
    votes = np.zeros((len(cast), len(voters)), np.float32)
    for row, found in enumerate(cast):
        votes[row, found] = 1
    *weights, bias = _fit_linear(votes, infer_labels(votes, np.array([*voters.values()]))).tolist()
    return ToxicityModel(dict(zip(voters, weights)), bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "score") -> DataFrame:
    """Adds the probability that each text is toxic; null and empty texts have that of a text without any mark.

    Every row is scored for itself. A column named as ``into`` is replaced.
    """
    docs = docs.drop(into) if into in docs.columns else docs
    at = docs.columns.index(text)
    places, weights = {m: i for i, m in enumerate(model.weights)}, np.array([*model.weights.values()], np.float64)
    bias = model.bias

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[int, ...]] = {}
        for batch in batches:
            sums = [bias + weights[sorted(_present(t.as_py(), known, places))].sum() for t in batch.column(at)]
            scores = 1 / (1 + np.exp(-np.clip(np.array(sums, np.float64), -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, into])

    return docs.mapInArrow(run, docs.select("*", F.lit(0.0).alias(into)).schema)


def toxicity_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document; a third of the ids, by hash, is held out of learning to measure it."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
