"""The corpus pipeline on small made-up documents: each stage acts and clean documents stay."""

import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    # Invented words.
    pick = random.Random(6)
    vocabulary = ["".join(pick.choices("abcdefghijklmnop", k=6)) for _ in range(2000)]

    def prose(n):
        return " ".join(pick.choices(vocabulary, k=n))

    passage, copied = prose(60), prose(80)
    texts = [prose(50) + "\nshared footer line" for _ in range(12)] + [copied, copied + " " + prose(1), prose(30) + " " + passage, passage + " " + prose(90),
                                                                         None, "", "12345"]
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    docs = columns = None
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.read.parquet(f"{tmp_path}/documents.parquet") if docs is None else docs
        columns = columns or docs.columns
        docs = corpus_pipeline.keep(stage(spark, docs, str(tmp_path)))
        assert docs.columns == columns
        seen[name] = {r.doc_id: r.text for r in docs.collect()}
    known, lines, single, whole = seen.values()
    assert set(known) == set(range(16))
    assert all("footer" not in t for t in lines.values())
    assert set(single) == set(range(16)) - {13}
    assert passage in whole[14] and passage not in whole[15] and len(whole[15].split()) == 90
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(single)


def test_one_of_many_exact_copies_stays_whole(spark, tmp_path):
    # Invented words.
    pick = random.Random(8)
    copied = "\n".join(" ".join("".join(pick.choices("abcdefghijklmnop", k=6)) for _ in range(12)) for _ in range(4))
    rows = [(i, copied, "en") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.keep(stage(spark, docs, str(tmp_path)))
    assert [r.text for r in docs.collect()] == [copied]


def test_one_of_many_near_copies_keeps_its_lines(spark, tmp_path):
    # Invented words; every copy has one other word at its end.
    pick = random.Random(9)
    lines = [" ".join("".join(pick.choices("abcdefghijklmnop", k=6)) for _ in range(15)) for _ in range(6)]
    rows = [(i, "\n".join([*lines[:-1], f"{lines[-1]} end{i}"]), "en") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.keep(stage(spark, docs, str(tmp_path)))
    assert [r.text for r in docs.collect()] == [rows[0][1]]


def test_missing_languages_are_filled(spark, tmp_path):
    # Made-up rows with a column that the language operator would add itself.
    rows = [(1, "the cat and the dog with the hat", "en", 0.5), (2, "der Hund und die Katze auf dem Dach", "de", 0.5),
            (3, "the dog with the cat and the hat", None, 0.7), (4, "12 34", None, 0.7), (5, None, "en", 0.7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    found = corpus_pipeline.with_known_language(spark, docs, str(tmp_path))
    assert found.columns == docs.columns
    assert {(r.doc_id, r.lang, r.score) for r in found.collect()} == {(1, "en", 0.5), (2, "de", 0.5), (3, "en", 0.7)}


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_documents_without_any_label_stay(spark, tmp_path):
    docs = spark.createDataFrame([(1, "some words", None), (2, "\u00e9", None), (3, "12 345", None), (4, None, None)],
                                 "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.with_known_language(spark, docs, str(tmp_path)).collect()} == {1, 2}
