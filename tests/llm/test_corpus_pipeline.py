"""Stages of the corpus pipeline.  All texts are made up for the tests."""

from __future__ import annotations

import corpus_pipeline


def test_unlabelled_documents_stay(spark):
    rows = [(1, "some words", None), (2, "12 34", None), (3, None, None), (4, "слова", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = corpus_pipeline.identify_language(spark, docs, "").orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [rows[0], rows[3]]


def corpus(spark, rows):
    """Documents with columns named like those that the operators add."""
    return spark.createDataFrame(
        [(k, t, lang, "web", None if t is None else len(t), "old", "old", "old") for k, t, lang in rows],
        "doc_id long, text string, lang string, source string, n_chars long, lang_pred string, row string, _found string")


def test_each_stage_on_clashing_columns_nulls_and_no_rows(spark, tmp_path):
    words = [f"word{k}" for k in range(60)]
    passage = " ".join(f"item{k}" for k in range(20))
    spark.createDataFrame([(1, passage), (2, "The"), (3, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [
        (1, " ".join(words), "en"), (2, " ".join(words), None), (3, "The mail of a.person@made-up.example is here", "en"),
        (4, f"The start {passage} end", "en"), (5, None, "en"), (6, "", None), (7, "123", "en"),
    ]
    docs = corpus(spark, rows)
    kept = {"language": {1, 2, 3, 4}, "near duplicates": {1, 3, 4, 5, 6, 7}, "benchmark": {1, 2, 3, 5, 6, 7}, "personal data": set(range(1, 8))}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, docs, str(tmp_path))
        assert got.columns == docs.columns
        found = {r.doc_id: r for r in got.collect()}
        assert set(found) == kept[name], name
        assert all((r.lang_pred, r.row, r["_found"]) == ("old", "old", "old") for r in found.values())
        if name == "personal data":
            assert "a.person" not in found[3].text and found[3].n_chars == len(found[3].text) and found[1].text == rows[0][1]
        assert stage(spark, docs.where("false"), str(tmp_path)).count() == 0
    assert corpus_pipeline.encode(spark, docs.where("false"), "").count() == 0


def test_all_stages(spark, tmp_path):
    passage = " ".join(f"item{k}" for k in range(20))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    corpus(spark, [(1, "one two three four five six", "en"), (2, "One two three, four five six!", "en"), (3, passage, "en"), (4, "42", "en")]).write.parquet(
        str(tmp_path / "documents.parquet"))
    assert [(r.doc_id, r.decoded) for r in corpus_pipeline.run(spark, str(tmp_path)).collect()] == [(1, "one</w> two</w> three</w> four</w> five</w> six</w>")]


def test_a_sure_prediction_replaces_a_wrong_label(spark):
    parts = {"aa": "the and her with", "bb": "der und sch über"}
    rows = [(k, " ".join([parts["ab"[k % 2] * 2]] * 9), "ab"[k % 2] * 2) for k in range(40)]
    docs = corpus(spark, [*rows, (98, rows[0][1], "bb"), (99, rows[1][1], None)])
    got = {r.doc_id: r.lang for r in corpus_pipeline.identify_language(spark, docs, "").collect()}
    assert got == {**{k: lang for k, _, lang in rows}, 98: "aa", 99: "bb"}
