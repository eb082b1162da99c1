"""Prepare a training corpus: from raw documents to token ids.

Toxic documents go, one document of each group of near copies stays, personal data
is replaced by its kind, sources are mixed to their target weights, and the texts
are encoded.  Each stage is written as Parquet and read again by the next one, so a
lost executor never repeats an earlier stage.

Stages take the documents and the folder of the other tables, and keep the columns
of the documents, whatever their names; the last one returns token ids in place of the text.

Null and empty texts are kept as clean, as copies of nothing and as texts without tokens.
Of rows that are repeated whole, one stays.  Null ids, languages and sources are values
like any other.  An empty table passes through all stages.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.llm.bpe import encode_texts
from staylake.llm.mixing import mix_sources, source_domain
from staylake.llm.pii import find_pii
from staylake.llm.similar import drop_near_copies
from staylake.llm.toxicity import held_out, labelled_examples, score_toxicity
from staylake.session import new_run_dir

MAX_TOXICITY = 0.7
#: Share of the tokens that the mix may use; sources beyond their weight are cut first.
MIX_SHARE = 0.9
#: Columns that operators read; they do not see the others.
WORKED_ON = ("doc_id", "text", "lang", "source")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeping_columns(stage: Stage) -> Stage:
    """Carry all other columns past a stage, so that none is replaced by one of the stage's own."""
    @functools.wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        others = [c for c in docs.columns if c not in WORKED_ON]
        carried = F.struct(*[F.col(f"`{c}`") for c in others]) if others else F.lit(None)
        done = stage(spark, docs.select(*WORKED_ON, carried.alias("_others")), sf_dir)
        return done.select(*[F.col(c) if c in WORKED_ON else F.col("_others").getField(c).alias(c) for c in docs.columns])

    return run


@keeping_columns
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity limit."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out())
    return score_toxicity(docs, labelled_examples(docs, labels)).where(F.col("toxicity") < MAX_TOXICITY)


@keeping_columns
def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


@keeping_columns
def redact_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return find_pii(docs, redact=True)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    redacted = redact_texts(spark, docs, sf_dir)
    length = F.char_length("text").cast("long")
    return redacted.withColumn("n_chars", length) if "n_chars" in docs.columns else redacted


@keeping_columns
def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the target weights leave in, each once."""
    placed = docs.withColumn("domain", source_domain(F.col("source")))
    return mix_sources(placed, budget_share=MIX_SHARE, max_epochs=1)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    encoded = encode_texts(docs.select(*WORKED_ON), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return encoded.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_copies),
    ("personal data", redact_personal_data),
    ("source mix", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_run_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
