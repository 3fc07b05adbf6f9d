import hashlib
import re
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from burstline.llm import exact_dedup, passage_dedup, simhash_dedup
from tests.llm.rows import ODD, documents, words


def normalised(text):
    return re.sub("[ \x09-\x0d]", "", text or "")


def test_exact_groups_match_brute_force(spark):
    texts = ODD + [(20, "abcdefgh" * 3), (21, "abcdefgh" * 2 + "abcdefgx"), (22, " " + "abcdefgh" * 3)]
    found = exact_dedup.duplicate_groups(documents(spark, texts), block_bytes=8).collect()
    groups = defaultdict(list)
    for i, t in texts:
        groups[normalised(t)].append((-len(t or ""), i is not None, i or 0, i))
    expected = {(i, min(groups[normalised(t)])[3], len(groups[normalised(t)]), hashlib.sha256(normalised(t).encode()).hexdigest()) for i, t in texts}
    assert {(r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in found} == expected
    assert sum(r["kept"] for r in found) == len(groups)


@pytest.mark.parametrize("drop", [exact_dedup.drop_duplicates, simhash_dedup.drop_near_duplicates])
def test_dropping_copies_keeps_columns_and_one_row_per_group(spark, drop):
    kept = drop(documents(spark, ODD))
    assert kept.columns == documents(spark, []).columns
    texts = [normalised(r["text"]) for r in kept.collect()]
    assert len(texts) == len(set(texts))
    assert normalised(words(1, 60)) in texts
    assert drop(documents(spark, [])).count() == 0


def brute_fingerprint(text):
    """Bit by bit, as the definition of the fingerprint says."""
    found = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not found:
        return 0
    shingles = [" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_comparing_every_pair(spark):
    base = words(5, 300)
    texts = ODD + [(30 + i, base.replace("Ba", "Zu", i)) for i in range(6)] + [(50 + i, words(50 + i, 5)) for i in range(30)]
    found = simhash_dedup.near_duplicate_groups(documents(spark, texts)).collect()
    prints = [(i, brute_fingerprint(t)) for i, t in texts]
    assert sorted((r["doc_id"] or 0, r["fingerprint"] % 2**64) for r in found) == sorted((i or 0, p) for i, p in prints)
    group = {p: p for _, p in prints}
    for _ in group:  # the least fingerprint in reach spreads over the links
        group = {a: min(group[b] for b in group if (a ^ b).bit_count() <= 2) for a in group}
    for r in found:
        own = group[r["fingerprint"] % 2**64]
        assert r["component_id"] == min((i for i, p in prints if group[p] == own and i is not None), default=None)


def test_links_between_fingerprints_are_complete(spark):
    near = [0, 1, 3, 7, 2**63 - 1, -1, -2, 0b1010, 0b0110, 5 << 60 & 2**63 - 1]
    found = simhash_dedup.linked_fingerprints(spark.createDataFrame([(v,) for v in near], "fingerprint long"), 2).collect()
    assert {tuple(r) for r in found} == {(a, b) for a in near for b in near if a < b and ((a ^ b) % 2**64).bit_count() <= 2}


def test_grid_points_never_pass_through_the_driver(spark):
    prints = spark.range(1000).select(F.xxhash64("id").alias("fingerprint"))
    found = simhash_dedup.linked_fingerprints(prints, 2)
    assert found.count() == len(found.collect())
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_repeated_passage_goes_and_the_first_one_stays(spark):
    passage = words(9, 54)
    texts = [(1, words(10, 45) + ". " + passage), (2, words(11, 45) + ". " + passage + ". " + words(12, 45)), (3, words(13, 90)), *((i, None) for i in (4, 5))]
    left = {r["doc_id"]: r["text"] for r in passage_dedup.remove_repeated_spans(documents(spark, texts)).collect()}
    assert left[1] == texts[0][1] and left[3] == texts[2][1] and left[4] is None
    assert passage not in left[2] and words(11, 45)[:100] in left[2] and words(12, 45)[-100:] in left[2]
    assert passage_dedup.repeated_spans(documents(spark, [])).count() == 0
    assert passage_dedup.remove_repeated_spans(documents(spark, ODD)).count() == len(ODD)


def test_short_last_sentence_of_a_copy_goes_too(spark):
    passage = " ".join(words(i, 12).replace(".", "").capitalize() + "." for i in range(40, 44)) + " So it ends."
    texts = [(1, passage), (2, passage), (3, words(15, 45) + ". " + passage + " " + words(16, 45))]
    left = {r["doc_id"]: r["text"] for r in passage_dedup.remove_repeated_spans(documents(spark, texts)).collect()}
    assert left[1] == passage and left[2] == ""
    assert left[3].split() == (words(15, 45) + ". " + words(16, 45)).split()


def test_job_gives_every_document_without_its_repeats(spark, scratch_dir):
    passage = words(17, 54)
    texts = [(1, passage), (2, words(18, 45) + ". " + passage), (3, None)]
    documents(spark, texts).write.parquet(scratch_dir + "/documents.parquet")
    found = {r["doc_id"]: r for r in passage_dedup.cleaned_documents_job(spark, scratch_dir).collect()}
    assert found[1]["text"] == passage and found[3]["text"] is None and found[1]["removed"] is None
    assert found[2]["text"].strip() == words(18, 45) + "."
    assert [tuple(s) for s in found[2]["removed"]] == [(len(texts[1][1]) - len(passage), len(texts[1][1]), 1)]
