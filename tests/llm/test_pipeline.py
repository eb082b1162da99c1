import os

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from staylake.llm.similar import near_duplicates


def test_stages_over_odd_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns = docs.columns
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd_dir).checkpoint()
        assert docs.columns == columns, name
        sizes.append(docs.count())
        if name == "near copies":
            groups = near_duplicates(docs).where("n_shingles > 0").groupBy("component_id").count()
            assert groups.where("count > 1 and component_id is not null").isEmpty()
        if name == "personal data":
            assert docs.where("text rlike '[a-z0-9]@[a-z0-9]+[.]example'").isEmpty()
    assert sizes[0] > sizes[1] > sizes[2] == sizes[3] > sizes[4] > 0.6 * sizes[0]
    texts = {r.doc_id: r.text for r in docs.collect()}
    encoded = corpus_pipeline.encode(spark, docs, odd_dir).collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert len(encoded) == sizes[4]
    for row in encoded[:200]:
        if row.doc_id is not None:
            assert library.decode(row.token_ids, skip_special_tokens=False) == (texts[row.doc_id] or "")


def test_columns_with_names_of_the_stages_pass_through(spark, odd_dir):
    # Names that the operators give to columns of their own.
    extra = ["toxicity", "Toxic_Evidence", "domain", "copies", "pii_spans", "_row", "n_tokens", "_others", "a.b"]
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").where("doc_id is not null").dropDuplicates(["doc_id"])
    for name in extra:
        docs = docs.withColumn(name, F.concat(F.lit(name), F.col("doc_id").cast("string")))
    columns, docs = docs.columns, docs.checkpoint()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd_dir).checkpoint()
        assert docs.columns == columns, name
    rows = docs.collect()
    assert rows and all(row[name] == f"{name}{row.doc_id}" for row in rows for name in extra)
    assert corpus_pipeline.encode(spark, docs, odd_dir).count() == len(rows)


def test_no_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, odd_dir).checkpoint()
        assert docs.isEmpty()
