"""The selector of personal data learns from every document."""

from pyspark.sql import functions as F

from corpus_pipeline import redaction_stage
from herdsense.llm.personal_data import find_personal_data, fit_selector


def _documents(spark, n):
    """Credentials and part numbers made up for the test, in one document of 10,000."""
    value = F.substring(F.sha2(F.col("id").cast("string"), 256), 1, 32)
    rare = F.when(F.col("id") % 20_000 == 0, F.concat(F.lit("then token="), value)).otherwise(F.concat(F.lit("part "), value))
    return spark.range(n).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10_000 == 0, rare).otherwise("hay").alias("text"))


def test_rare_evidence_among_many_documents_is_learnt(spark):
    docs = _documents(spark, 800_000)
    selector = fit_selector(docs)
    assert "secret" in selector.thresholds
    found = find_personal_data(docs.filter("text != 'hay'"), selector).filter(F.size("found") > 0)
    assert found.filter("text LIKE '%token=%'").count() == 40 == found.count()


def test_redaction_finds_rare_credentials(spark):
    docs = _documents(spark, 800_000).withColumn("n_chars", F.length("text"))
    clean = redaction_stage(spark, docs, "").groupBy("text").count().filter("count > 1")
    assert {r.text: r["count"] for r in clean.collect()} == {"hay": 799_920, "then token=[secret]": 40}
