"""The stages run in turn, keep the columns of documents, and end in packed sequences."""

import corpus_pipeline


def test_stages_in_turn(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, sf_small), "stage")
        assert docs.columns == columns and docs.count() > 0, name
    packed = corpus_pipeline.pack_sequences(spark, docs, sf_small)
    assert packed.groupBy("sequence_id").sum("length").filter("`sum(length)` > 2048").isEmpty()


def test_near_copies_from_four_fifths_on_go(spark, sf_small):
    # Made-up texts of 50 shingles; one other word changes 5 of them: 45 of 55 are shared, or 82%.
    words = [f"word{i}" for i in range(54)]
    texts = [" ".join(words), " ".join([*words[:27], "other", *words[28:]])]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    assert [r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, docs, sf_small).collect()] == [0]
