"""URL rules, vector search and connected components against plain versions."""

import random

from pyspark.sql import functions as F

from fareline.llm import components, url_rules, vector_search
from tests.llm import plain

RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "a.example.org/en/1"), ("block", "a.example.org/en/1"),
         ("block", "com/de/"), ("allow", "net"), ("block", "/secret/")]


def test_url_rules(spark):
    # Invented addresses.
    urls = [None, "", "no address", "http://", "http://a.ORG", "http://a.org/", "https://x.example.org/es/1?q=/x", "https://example.org/en/12#a",
            "https://a.Example.org/en/1", "https://notexample.org/es/1", "http://b.com/de/x", "http://b.com/De/x", "http://com/de/", "ftp://c.net?x",
            "http://u@h.net:80/a", "http://é.org/ü\n", "http://q.de/secret/1", "http://a.org/", "a://b://c.org/"]
    rules = [r for r in RULES if not r[1].startswith("/")]
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, host string, rule string")
    found = sorted(tuple(r) for r in url_rules.judge_urls(pages, rules).collect())
    assert found == [(i, *plain.judge_url(u, rules)) for i, u in enumerate(urls)]
    anywhere = {r.page_id for r in url_rules.judge_urls(pages, RULES).collect() if r.verdict == "block" and r.rule == "/secret/"}
    assert anywhere == {16}
    assert {r.verdict for r in url_rules.judge_urls(pages, [], "block").collect()} == {"block"}
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_vector_search(spark):
    pick = random.Random(5)
    rows = [(i, [pick.randint(-20, 20) for _ in range(pick.choice([6, 6, 6, 4]))]) for i in range(900)] + [(900 + i, [7] * 6) for i in range(300)]
    odd = [(2000, None), (2001, [1, None]), (None, [1, 2])]
    table = spark.createDataFrame(rows + odd, "vec_id long, terms array<long>").repartition(3)
    found = sorted(tuple(r) for r in vector_search.top_k(table, table.filter(F.col("vec_id") % 50 == 0), 5).collect())
    assert found == plain.top_k(rows, [r for r in rows if r[0] % 50 == 0], 5)
    few = spark.createDataFrame(rows[:3], table.schema)
    assert vector_search.top_k(few, few, 5).count() == 6
    assert vector_search.top_k(few.limit(0), few, 5).count() == 0 == vector_search.top_k(few, few.limit(0), 5).count()


def test_a_repeated_query_is_asked_once(spark):
    rows = [(i, [i, 1]) for i in range(8)] + [(5, [5, 1])]
    table = spark.createDataFrame(rows, "vec_id long, terms array<long>")
    found = vector_search.top_k(table, table.filter("vec_id = 5"), 3).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(5, 1, 7, 36), (5, 2, 6, 31), (5, 3, 4, 21)]


def test_quantised_vectors(spark):
    table = spark.createDataFrame([([0.5, -0.001],), ([float("nan")],), ([float("inf")],), ([None],), (None,), ([],)], "embedding array<float>")
    assert [r[0] for r in table.select(vector_search.quantise("embedding")).collect()] == [[128, -1], None, None, None, None, []]


def test_components(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 120), (120, 110), (130, 110), (7, 7)] + [(200, 200 + i) for i in range(1, 60)]
    found = components.components(spark.createDataFrame(links, "a long, b long"))
    expected = {i: 0 for i in range(41)} | dict.fromkeys((100, 110, 120, 130), 100) | {200 + i: 200 for i in range(60)}
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected.items())
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0
