import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_their_promises(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    columns, kept = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_mid).cache()
        assert docs.columns == columns, name
        kept.append(docs.count())
    assert kept[0] > kept[1] == kept[2] > kept[3] > 0.7 * kept[0]
    assert docs.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 2
    packed = corpus_pipeline.pack_sequences(spark, docs, sf_mid)
    assert packed.groupBy("doc_id", "start").count().count() >= docs.select("doc_id").distinct().count()


def test_odd_tables(spark, odd_dir):
    assert corpus_pipeline.run(spark, odd_dir).count() > 500
