"""The whole corpus pipeline over a small made-up table with null and repeated ids."""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")
from cellpulse.llm import line_dedup, mixing


def made_up_documents():
    rng = random.Random(2)
    words = [f"word{i}" for i in range(900)]
    texts = ["\n".join(" ".join(rng.choices(words, k=12)) for _ in range(5)) for _ in range(80)]
    rows = [([None, 7, i][min(i % 10, 2)], t, ["web", "books"][i % 2]) for i, t in enumerate(texts)]
    return rows + [(500, None, "web"), (501, "", None), (502, texts[3], "web"), (None, texts[4] + " more", "web")]


def test_different_texts_pass_the_whole_pipeline(spark, tmp_path):
    rows = made_up_documents()
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 0) for i in range(2, 80, 3)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert {i for i, *_ in rows if i is not None and i < 80} <= kept


def test_rows_that_share_an_id_lose_only_their_own_lines(spark):
    shared = "one two three four five six"
    rows = [(7, f"{shared}\nonly here is this line kept"), (7, f"something else that is new to all\n{shared}"), (None, f"{shared}\nnull one"), (None, "null two")]
    left = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    text = "\n".join(r.text for r in left)
    assert text.count(shared) == 1
    assert all(t in text for t in ("only here is this line kept", "something else that is new to all", "null one", "null two"))


def test_documents_without_ids_are_mixed_one_by_one(spark):
    rows = [(None, f"{i} " + "word " * 99, "a") for i in range(20)]
    mixed = mixing.apply_mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), share=0.5)
    assert mixed.count() == 10
