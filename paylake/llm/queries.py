"""Each corpus operator applied to its whole table: ``query(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.bpe import encode_texts
from paylake.llm.decontamination import benchmark_overlaps
from paylake.llm.guess_cost import learn_words
from paylake.llm.language import identify_languages, train_on_documents
from paylake.llm.language_model import score_texts
from paylake.llm.minhash import near_duplicates
from paylake.llm.quality import judge_quality
from paylake.llm.ranked_search import rank_documents
from paylake.llm.secret_spans import find_secrets
from paylake.llm.sharding import write_shards
from paylake.llm.token_counts import count_tokens, single_spaces
from paylake.session import shared_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """A file of the folder of public tokenizers that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _hex_digest(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's near-duplicate group by 2-word shingles at a similarity of 0.8, and whether it is kept."""
    groups = near_duplicates(spark, _table(spark, tables_dir, "documents"), width=2)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                         F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def encoded_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-pair ids of every document and the text decoded from them, as counts and digests."""
    encoded = encode_texts(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"), decoded=True)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          _hex_digest(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
                          _hex_digest(F.col("decoded")).alias("decoded_sha256"))


def token_counts(spark: SparkSession, tables_dir: str, cache: str | None = None, context: int = 2048) -> DataFrame:
    """Token count of every document and whether it exceeds a model's context, through a count cache.

    ``cache`` is the folder of stored counts; without one the run starts an empty cache in the shared folder.
    """
    cache = cache or f"{shared_dir(spark)}/token-counts-{uuid.uuid4().hex[:12]}"
    counts = count_tokens(spark, _table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"), cache,
                          normalise=single_spaces, words_apart=True)
    return counts.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > context).alias("over_limit"))


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them, by a hash of the id, is held out from training."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    network = train_on_documents(docs, ~held_out)
    return identify_languages(docs.withColumn("held_out", held_out), network, keep=("doc_id", "held_out"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold most of a benchmark item, in any order of its passages."""
    overlaps = benchmark_overlaps(spark, _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return overlaps.select(F.col("id").alias("doc_id"), "item_id", "item_words", "covered", "n_tiles")


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, all spans, and a digest of those in known formats."""
    docs = _table(spark, tables_dir, "documents")
    found = find_secrets(docs, words=learn_words(docs))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        _hex_digest(joined(F.filter("spans", lambda s: s.kind != "guess"))).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"), count("guess"))


def shuffled_shards(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """All documents in random order in 16 shards whose record counts differ by one at most.

    The shards are written to ``path``; without one, to a new folder in the shared folder.
    """
    path = path or f"{shared_dir(spark)}/shards-{uuid.uuid4().hex[:12]}"
    text = F.coalesce(F.col("text"), F.lit(""))
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    return write_shards(spark, _table(spark, tables_dir, "documents"), path, spread=place).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, base rules and the verdict of risk-controlled cutoffs for every document."""
    judged = judge_quality(spark, _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
    return judged.select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a bigram model; a seventh of them, by a hash of the id, is held out."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    return score_texts(spark, docs, ~held_out, spread=place).select(
        F.col("id").alias("doc_id"), (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    found = rank_documents(spark, _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select("item_id", "rank", F.col("id").alias("doc_id"), "score")
