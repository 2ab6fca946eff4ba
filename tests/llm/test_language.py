"""Language identification: held-out accuracy, rejection and odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from retailscope.llm import language


def test_held_out_accuracy(spark, sf01):
    found = language.document_languages(spark, sf01).where("held_out")
    truth = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang").where("lang IS NOT NULL")
    right = found.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.97


def test_odd_rows_and_rejection(spark, sf01):
    model = language.train_on_documents(spark, sf01)
    texts = [None, "", "12 + 34 = ?", "the of and that with from this were " * 20,
             "\u4e2d\u6587\u6587\u672c\u6d4b\u8bd5\u6c49\u5b57" * 30, "the " * 200_000]
    rows = [(i, t, "de") for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in language.predict(
        spark.createDataFrame(rows, "doc_id long, text string, lang_pred string"), model).collect()}
    assert [found[i].lang_pred for i in range(3)] == ["und"] * 3
    assert [found[i].score for i in range(3)] == [0.0] * 3
    assert found[3].lang_pred == found[5].lang_pred == "en" and found[3].accepted
    kept = language.keep_accepted(spark.createDataFrame(rows, "doc_id long, text string, lang string"), model)
    assert kept.columns == ["doc_id", "text", "lang"]
    assert {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if r.accepted}
    assert all(0 <= r.score <= 1 for r in found.values())
    clash = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "doc_id long, text string, lang string, _lettered int")
    assert language.keep_accepted(clash, model).columns[-1] == "_lettered"
    assert language.keep_accepted(clash, model).count() == kept.count()
    assert language.keep_accepted(clash.limit(0), model).count() == language.predict(clash.limit(0), model).count() == 0


def test_no_labels(spark):
    documents = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    row = language.predict(documents, language.train(documents)).first()
    assert (row.lang_pred, row.score, row.accepted) == ("und", 0.0, False)
