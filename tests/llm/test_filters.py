import random

from burstline.llm import decontamination, toxicity
from tests.llm.rows import ODD, documents, words


def test_reordered_benchmark_item_is_found(spark):
    item = words(20, 40)
    halves = item.split()
    turned = " ".join(halves[20:] + ["between"] + halves[:20]).upper()
    texts = ODD + [(40, words(21, 80) + " " + turned), (41, words(21, 80)), (42, " ".join(halves[:15]) + " " + words(22, 50))]
    items = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string")
    found = decontamination.benchmark_overlaps(documents(spark, texts), items).collect()
    assert [(r["doc_id"], r["item_id"], r["coverage"]) for r in found] == [(40, 1, 1.0)]
    clean = decontamination.drop_contaminated(documents(spark, texts), items)
    assert clean.count() == len(texts) - 1 and clean.columns == documents(spark, []).columns


def test_tiles_never_overlap():
    # Two runs of six share the item's words 3 to 5: the second one keeps too few to count.
    assert decontamination.tiled_words([(0, 0), (1, 1), (20, 3), (21, 4)], 5) == 6
    assert decontamination.tiled_words([(0, 0), (30, 10)], 5) == 10


def test_toxicity_learns_words_from_examples(spark):
    # Made-up insults: one word, and a stem with changing ends.
    toxic = [(i, words(i, 40) + (" glorbag " if i % 2 else f" fnurk{'aeiou'[i % 5]}t ") + words(i + 900, 40)) for i in range(300, 400)]
    docs = documents(spark, toxic + [(i, words(i, 80)) for i in range(400, 700)] + ODD)
    labels = spark.createDataFrame([(i, int(i < 400)) for i in range(300, 700) if i % 4] + [(None, 1), (401, None)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()}
    assert all(scores[i] > 0.7 for i in range(300, 400)) and all(scores[i] < 0.3 for i in [*range(400, 700), 1, 2, 6, 7])
    nothing = toxicity.fit_toxicity(docs, labels.where("false"))
    assert toxicity.score_toxicity(docs, nothing).where("score >= 0.5").count() == 0
