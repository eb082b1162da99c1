import numpy as np
import pytest
from pyspark.sql import functions as F

from staylake.llm.langid import codewords, document_languages, identify_languages, learn_languages

# Made-up sentences, enough to tell two languages apart.
EXAMPLES = [("en", "the house and the garden are by the sea"), ("en", "this is what they said when we were there"),
            ("de", "das Haus und der Garten liegen nicht am Meer"), ("de", "ich weiß nicht, was sie gestern gesagt haben")] * 3
TEXTS = [(1, "they were in the garden", "a"), (2, "Sie haben das Haus nicht gesehen", "b"), (3, None, "c"), (4, "", "d"),
         (5, "12 – 34 !!", "e"), (5, "they were in the garden " * 20_000, "f"), (None, "der Garten", "g")]
SCHEMA = "doc_id long, text string, lang_pred string"


def test_held_out_documents(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, sf_dir).join(docs, "doc_id").collect()
    unseen = [r for r in found if r.held_out and r.lang]
    assert len(found) == docs.count() and len(unseen) > 100
    assert sum(r.lang_pred == r.lang for r in unseen) >= 0.98 * len(unseen)
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_texts_and_clashing_columns(spark):
    model = learn_languages(spark.createDataFrame([*EXAMPLES, (None, "x"), ("de", None)], "lang string, text string"))
    rows = identify_languages(spark.createDataFrame(TEXTS, SCHEMA), model).collect()
    assert [(r.doc_id, r.lang_pred) for r in rows] == [
        (1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "und"), (5, "en"), (None, "de")]
    again = identify_languages(spark.createDataFrame(TEXTS[::-1], SCHEMA), model).collect()
    assert [r.lang_score for r in again[::-1]] == [r.lang_score for r in rows]


@pytest.mark.parametrize("examples, expected", [([], "und"), (EXAMPLES[:2], "en")])
def test_none_or_one_language(spark, examples, expected):
    model = learn_languages(spark.createDataFrame(examples, "lang string, text string"))
    found = identify_languages(spark.createDataFrame(TEXTS, SCHEMA), model)
    assert {r.lang_pred for r in found.where("text rlike '[a-z]'").collect()} == {expected}
    assert identify_languages(found.limit(0).select("text"), model).count() == 0


def test_texts_between_two_languages_are_flagged(spark):
    model = learn_languages(spark.createDataFrame(EXAMPLES, "lang string, text string"))
    mixed = spark.createDataFrame([("zzz qqq",), ("they were there",)], "text string")
    flags = identify_languages(mixed.select(F.col("text")), model).collect()
    assert [r.lang_ambiguous for r in flags] == [True, False]


@pytest.mark.parametrize("n", [2, 4, 5, 6, 40])
def test_codewords_differ_in_many_bits(n):
    code = codewords(n)
    apart = [int((code[i] != code[j]).sum()) for i in range(n) for j in range(i)]
    assert code.shape[0] == n and min(apart) >= code.shape[1] / 4
    assert (np.abs(code.sum(axis=0)) < n).all()
