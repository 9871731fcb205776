"""The corpus pipeline on a few rows with known copies, repeats and benchmark passages."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    source = random.Random(1)

    def prose(count: int) -> str:
        return " ".join("".join(source.choices("abcdefgh", k=5)) for _ in range(count))

    item, passage = prose(20), prose(15)
    texts = {1: prose(80), 3: f"{prose(40)} {passage}", 4: f"{prose(60)} {passage}", 5: f"{prose(30)} {item} {prose(30)}", 6: None, 7: "12 34", 8: prose(3)}
    texts[2] = texts[1] + " end"
    rows = [(i, t, "aa", "s", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {r.doc_id: r.text for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(kept) == {1, 3, 4, 8}
    assert kept[1] == texts[1] and kept[3] == texts[3] and kept[8] == texts[8]
    assert passage not in kept[4] and texts[4].startswith(kept[4][:300])


def test_documents_stay_when_no_language_is_known(spark):
    texts = {1: "some words", 2: None, 3: "12 34", 4: "naïve café"}
    docs = spark.createDataFrame([(i, t, None) for i, t in texts.items()], "doc_id long, text string, lang string")
    kept = corpus_pipeline.in_a_language(spark, docs, "").collect()
    assert sorted(map(tuple, kept)) == [(1, "some words", None), (4, "naïve café", None)]


def test_languages_decide_what_stays_and_reach_the_result(spark, tmp_path):
    source = random.Random(2)
    letters = {"aa": "abcdef", "bb": "ghijkl", "cc": "mnopqr"}

    def prose(lang: str, count: int) -> str:
        return " ".join("".join(source.choices(letters[lang], k=5)) for _ in range(count))

    rows = [(10 * i + n, prose(lang, 60), lang) for i in range(1, 30) for n, lang in enumerate(letters)]
    rows += [(1, prose("bb", 60), None), (2, " ".join(prose(lang, 40) for lang in letters), None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "'s' AS source", "length(text) AS n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "no such passage in any of the documents")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {r.doc_id: r.lang for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert kept == {i: lang or "bb" for i, _, lang in rows if i != 2}
