"""Stages of the corpus pipeline on small tables made up for these tests."""

import corpus_pipeline
from tickforge.llm import near_duplicates


def test_documents_stay_when_no_language_is_labelled(spark):
    rows = [(1, "plain words", None), (2, "12 !?", None), (3, None, None), (4, "\u6f22\u5b57", None)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, df, "")
    assert kept.columns == df.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 4]


def test_one_row_stays_of_each_class_when_ids_repeat(spark):
    first, second = (" ".join(f"{x}{k}" for k in range(60)) for x in "ab")
    rows = [(5, first), (5, first), (5, second), (7, second + " more"), (None, first), (None, "two words"), (9, None), (9, "")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.keep_one_near_duplicate(spark, df, "").collect()
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, [(5, first), (5, second), (None, "two words"), (9, None), (9, "")]))
    found = near_duplicates.near_duplicates(df).collect()
    assert sorted(map(tuple, found)) == [(5, 5, 1), (5, 5, 1), (5, 5, 1), (7, 5, 1), (9, 9, 0), (9, 9, 0)]


def test_one_of_two_rows_with_the_same_id_keeps_a_shared_passage(spark):
    shared, own = (" ".join(f"{x}{k}" for k in range(20)) for x in "ab")
    df = spark.createDataFrame([(5, shared), (5, f"{shared}\n{own}"), (None, own), (None, own)], "doc_id bigint, text string")
    texts = [r["text"] for r in corpus_pipeline.cut_repeated_passages(spark, df, "").collect()]
    assert "\n".join(texts).split("\n").count(shared) == 1 and "\n".join(texts).split("\n").count(own) == 1
