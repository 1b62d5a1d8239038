"""The stages of the corpus pipeline on made-up documents, and on a stored table."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_take_effect_and_keep_clean_documents(spark, tmp_path):
    rng = random.Random(5)
    text = lambda n: " ".join("".join(rng.choices("abcdeginorst", k=rng.randrange(2, 8))) for _ in range(n))
    item, passage = text(20), text(60)
    near = text(150)
    rows = {k: text(100) for k in range(40)}
    rows |= {50: None, 51: "12 34", 60: near, 61: near + " more", 62: near, 70: f"{text(50)} {passage} {text(9)}", 71: f"{text(50)} {passage} {text(9)}", 80: f"{text(40)} {item} {text(40)}"}
    docs = spark.createDataFrame([(k, t, "xx", "made", len(t or ""), True) for k, t in rows.items()], "doc_id long, text string, lang string, source string, n_chars long, found boolean")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    columns = docs.columns
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        assert number == 4 or docs.columns == columns
        if number == 2:
            cut = {r.doc_id: r.text for r in docs.collect()}
    assert sorted(r.doc_id for r in docs.collect()) == [*range(40), 60, 70, 71]
    assert passage in cut[70] and passage[5:-5] not in cut[71] and all(cut[k] == rows[k] for k in [*range(40), 60])


def test_documents_without_an_id_are_filtered_too(spark, tmp_path):
    """Made-up texts: a benchmark passage, two copies and a clean text, all without ids."""
    rng = random.Random(6)
    text = lambda n: " ".join("".join(rng.choices("abcdeginorst", k=rng.randrange(2, 8))) for _ in range(n))
    item, copied, clean = text(20), text(120), text(100)
    texts = [f"{text(40)} {item} {text(40)}", copied, copied, clean]
    rows = [(None, t, "xx") for t in texts] + [(k, text(100), "xx") for k in range(9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("n_chars", F.length("text").cast("long"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
    assert sorted(r.text for r in docs.collect()) == sorted([copied, clean, *(t for _, t, _ in rows[4:])])


def test_new_ids_are_free(spark):
    for ids in ([None, None, None], [None, 5, None, -3], [None, (1 << 63) - 1, None, 0]):
        found = [r.doc_id for r in corpus_pipeline.with_ids(spark.createDataFrame([(k,) for k in ids], "doc_id long")).collect()]
        assert None not in found and len(set(found)) == len(ids) and set(ids) - {None} <= set(found)


def test_whole_table(spark, small, odd):
    for folder in (small, odd):
        found = corpus_pipeline.run(spark, folder)
        assert found.columns[0] == "doc_id" and 0 < found.count() <= spark.read.parquet(f"{folder}/documents.parquet").count()
