"""Periodic runs of words against a version that compares words at every distance."""

import random

import numpy as np
import pytest

from fareline.llm.periodic_runs import collapse_runs, find_runs
from fareline.llm.queries import periodic_run_report
from fareline.llm.text_arrays import mix
from tests.llm import plain


def invented_words(pick):
    """Made-up words: blocks of many lengths, looped from half a time to seven times."""
    own = []
    for _ in range(pick.randint(1, 5)):
        letters = pick.choice([1, 2, 3, 50])
        block = [pick.randrange(letters) for _ in range(pick.choice([1, 2, 3, 5, 8, 9, 16, 17, 33, 40, 64, 65]))]
        if pick.random() < 0.4:
            block = [0] * pick.randint(1, 60) + block
        own += (block * 7)[:int(len(block) * pick.uniform(0.5, 7))]
    return own[:700]


def test_every_run_is_found():
    pick = random.Random(3)
    for _ in range(300):
        own = invented_words(pick)
        found = find_runs(mix(np.array(own, np.uint64) + np.uint64(9)), len(own))
        assert [(s, e - s, p) for s, e, p in found.tolist()] == plain.periodic_runs(own)


def test_texts(spark):
    pick = random.Random(4)
    texts = [" ".join(f"w{w}" for w in invented_words(pick)) for _ in range(60)]
    texts += [None, "", " \n ", "a", "a a a a a", "a a a a a a", "b\ta\na  a a a a", "é é é é é é é", texts[0], "x " * 40_000]
    rows = [(i, t, "x", i) for i, t in enumerate(texts)] + [(None, "q q q q q q", "x", 0)]
    found = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words int"))
    assert found.columns == ["doc_id", "text", "n_words", "runs"]
    got = {r.doc_id: (r.text, r.n_words, [tuple(x) for x in r.runs]) for r in found.collect()}
    for i, text in [*enumerate(texts[:-1]), (None, "q q q q q q")]:
        own = plain.words(text)
        runs = plain.periodic_runs(own)
        again = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert got[i] == (" ".join(w for i, w in enumerate(own) if i not in again), len(own), runs)
    assert got[len(texts) - 1] == ("x", 40_000, [(0, 40_000, 1)])
    assert collapse_runs(found.drop("runs").limit(0)).count() == 0
    with pytest.raises(ValueError):
        collapse_runs(found, periods=3)


def test_report(spark):
    rows = [(1, "a b a b a b a b c c c c c c c c"), (2, "a b"), (3, None)]
    found = {r.doc_id: tuple(r)[1:] for r in periodic_run_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1] == (2, 8, 8, 1, 8000, plain.sha256("0,8,2\n8,8,1\n"), plain.sha256("a b c"))
    assert found[2] == (0, None, None, None, None, plain.sha256(""), plain.sha256("a b"))
    assert found[3] == (0, None, None, None, None, plain.sha256(""), plain.sha256(""))
