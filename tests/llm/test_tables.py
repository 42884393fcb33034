"""The bitmap that keeps needless rows out of joins."""

from pyspark.sql import functions as F

from fareline.llm.tables import likely_in


def test_rows_with_a_listed_id_pass_and_hardly_any_other(spark):
    table = spark.range(-500, 20_000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    table = table.union(spark.createDataFrame([(None, "x"), (7, "again")], "doc_id long, text string"))
    ids = table.filter("doc_id % 7 = 0").select("doc_id")
    passed = likely_in(table, ids, "doc_id")
    assert passed.columns == ["doc_id", "text"]
    assert passed.filter("doc_id % 7 = 0").count() == ids.count()
    assert passed.filter("doc_id IS NULL OR doc_id % 7 <> 0").count() < 40
    assert likely_in(table, ids.limit(0), "doc_id").count() == 0
