"""From raw documents to token ids: the corpus operators as one pipeline.

``STAGES`` lists the stages in order.  Each takes (spark, docs, sf_dir) and returns what it keeps, with the columns of
``docs``; the last one returns the token ids.  Write each stage's result before the next one, as ``run`` does: a stage
then starts from files, whatever happened to the executors before.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.bpe import encode_texts
from paylake.llm.decontamination import benchmark_overlaps
from paylake.llm.guess_cost import learn_words
from paylake.llm.minhash import near_duplicates
from paylake.llm.quality import judge_quality
from paylake.llm.secret_spans import find_secrets
from paylake.plans.staging import stage


def _with_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Keep or drop the rows of ``docs`` whose id and text have one of the row keys."""
    return docs.withColumn("_row_key", F.xxhash64("doc_id", "text")).join(keys.select(F.col("row_key").alias("_row_key")), "_row_key", how)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    judged = judge_quality(spark, docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _with_keys(docs, judged.where(~F.col("kept")), "left_anti").drop("_row_key")


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    keepers = near_duplicates(spark, docs).where("keeper")
    return _with_keys(docs, keepers, "left_semi").dropDuplicates(["_row_key"]).drop("_row_key")


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold benchmark passages."""
    leaks = benchmark_overlaps(spark, docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _with_keys(docs, leaks, "left_anti").drop("_row_key")


def secret_redaction(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets inside the texts; every document stays."""
    numbered = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])  # other columns may have any name
    text = numbered.columns[docs.columns.index("text")]
    found = find_secrets(numbered, text, keep=tuple(c for c in numbered.columns if c != text), redacted=True,
                         words=learn_words(docs))
    named = found.withColumnRenamed("redacted", text).select(*numbered.columns).toDF(*docs.columns)
    return named.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text for training."""
    encoded = encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), keep=("doc_id", "lang", "source"))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicate_removal),
    ("benchmark decontamination", benchmark_decontamination),
    ("secret scans", secret_redaction),
    ("byte-pair encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage_function in STAGES:
        docs = stage(spark, stage_function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
