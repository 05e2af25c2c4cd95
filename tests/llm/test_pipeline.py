import corpus_pipeline


def test_rows_are_told_apart_without_identifiers(spark, tmp_path):
    """Invented documents without an identifier, delivered twice, and sharing one with a rejected document."""
    text = lambda name: " ".join(f"{name}{k}" for k in range(60))
    rows = [(None, "too short"), (None, text("a")), (None, text("b")), (1, text("c")), (1, text("c")), (2, text("d")), (2, "too short")]
    spark.createDataFrame([("item", text("a"))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    documents = spark.createDataFrame([(*r, "site") for r in rows], "doc_id long, text string, source string")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:4]:
        documents = stage(spark, documents, str(tmp_path)).localCheckpoint()
        kept.append(sorted(((r.doc_id, r.text[0]) for r in documents.collect()), key=str))
    good = [(1, "c"), (1, "c"), (2, "d"), (None, "a"), (None, "b")]
    assert kept == [good, good, good[1:], [(1, "c"), (2, "d"), (None, "b")]]
