"""Benchmark phrases in documents against a version that looks for each of them in turn."""

import random

from fareline.llm.decontamination import contamination, phrase_matches
from tests.llm import plain


def test_contamination(spark):
    pick = random.Random(8)
    # Made-up texts of few different words, so that phrases share most of theirs.
    common = ["the", "of", "and", "a1", "é", "to", "in"]

    def invented(n):
        return [pick.choice(common) if pick.random() < 0.8 else f"w{pick.randrange(400)}" for _ in range(n)]

    items = [(i, " ".join(invented(pick.choice([3, 9, 10, 11, 40])))) for i in range(25)]
    items += [(3, "the of and"), (None, "rare phrase without id"), (90, None), (91, " .-! "), (92, "The of-and THE, of and the of and the of"), (93, items[0][1])]
    texts = []
    for _ in range(80):
        words = invented(pick.choice([0, 5, 60, 300]))
        for _, item in pick.choices(items, k=2):
            start = pick.randrange(len(words) + 1)
            part = plain.benchmark_words(item)
            words[start:start] = part[:pick.choice([len(part), 10])]
        texts.append(pick.choice([" ", ", ", "\n"]).join(words).upper().replace("É", "é"))
    texts += [None, "", "RARE phrase, without id!", "nothing here", "the of and " * 3000]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(None, texts[0], 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_hit int").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in contamination(documents, benchmark).collect()}
    assert len(found) == len(rows)
    assert found == {i: plain.contamination(t, items, 10) for i, t, _ in rows}
    assert sum(hit > 0 for _, hit, _ in found.values()) > 40

    assert all(tuple(r)[2:] == (0, [], []) for r in contamination(documents, benchmark.limit(0)).collect())
    assert contamination(documents.limit(0), benchmark).count() == 0


def test_near_phrases(spark):
    texts = {1: "one two three four five", 2: "zero one two and three four five", 3: "two one three four five", 4: "one two three four",
             5: "one two x x x x three four five"}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    phrases = spark.createDataFrame([("one two three four five",), ("never seen",)], "phrase string")
    found = {r.doc_id: r.exact for r in phrase_matches(documents, phrases, slack=1).groupBy("doc_id").agg({"exact": "max"}).toDF("doc_id", "exact").collect()}
    assert found == {1: True, 2: False, 3: False}
    assert {r.doc_id for r in phrase_matches(documents, phrases).collect()} == {1}
