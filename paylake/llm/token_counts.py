"""Token counts with a cache that outlives the job.

A count belongs to a pair of digests: of the normalised content and of the tokenizer file.  Documents are joined
with the stored counts; only contents without one are encoded, once each, and then appended.  A second run over
a grown corpus encodes what is new.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.batches import map_batches, slices
from paylake.plans.staging import StagingArea, stage

CACHE_SCHEMA = "tokenizer string, digest string, n_tokens bigint"
CACHED = 400_000
"""Counted words that a Python worker remembers; it forgets them all when they are more."""
_NOT_EVERYWHERE_SPACES = "\x1c\x1d\x1e\x1f"  # white space to str.split, but not to tokenizers


def single_spaces(text: Column) -> Column:
    """Text with runs of ASCII white space as one space: the same content for tokenizers that drop white space."""
    return F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "))


class _Counter(dict):
    """Token counts of words or texts, taken from the tokenizer's own library when first asked for."""

    def __init__(self, suffix: str, content: bytes):
        super().__init__()
        if suffix == ".model":
            import sentencepiece

            self.count = lambda text, p=sentencepiece.SentencePieceProcessor(model_proto=content): len(p.encode(text))
        else:
            from tokenizers import Tokenizer

            encoder = Tokenizer.from_buffer(content)
            encoder.no_truncation()
            encoder.no_padding()
            self.count = lambda text: len(encoder.encode(text, add_special_tokens=False))

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED:
            self.clear()
        n = self[word] = self.count(word)
        return n

    def by_words(self, text: str) -> int:
        if any(c in text for c in _NOT_EVERYWHERE_SPACES):
            return self.count(text)
        return sum(map(self.__getitem__, text.split()))


@lru_cache(maxsize=2)
def _counter(suffix: str, content: bytes) -> _Counter:
    return _Counter(suffix, content)


def _count(suffix: str, content: bytes, words_apart: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(suffix, content)
        count = counter.by_words if words_apart else counter.count
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.record_batch({"digest": part.column("digest"), "n_tokens": pa.array(
                    [count(t or "") for t in part.column("text").to_pylist()], pa.int64())})
    return run


def count_tokens(spark: SparkSession, docs: DataFrame, tokenizer: str, cache: str, id: str = "doc_id", text: str = "text",
                 normalise: Callable[[Column], Column] = lambda text: text, words_apart: bool = False) -> DataFrame:
    """Count the tokens of every whole text with ``tokenizer`` (a .json or .model file), through the cache folder ``cache``.

    Returns a row for each row of ``docs``: ``id``, ``n_bytes`` (UTF-8) and ``n_tokens``, without begin, end or
    padding tokens.  ``normalise`` may map texts to one content only if the tokenizer counts them alike.  Set
    ``words_apart`` for tokenizers that drop white space: their counts are sums over words.

    NULL and empty texts have 0 bytes and the count of an empty text.  Repeated texts are encoded once.  Entries
    that a failed or parallel run appended twice are read once.
    """
    file, area = Path(tokenizer), StagingArea(spark)
    content = file.read_bytes()
    version = hashlib.sha256(content).hexdigest()
    source = docs.select(F.col(id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    source = source.withColumn("row_key", F.xxhash64("id", "text"))
    digests = stage(spark, source.select("id", "row_key", F.octet_length("text").cast("long").alias("n_bytes"),
                                         F.sha2(normalise(F.col("text")), 256).alias("digest")), "digests")

    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)  # so that a new cache can be read
    known = (spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
             .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))
    misses = stage(spark, digests.groupBy("digest").agg(F.min("row_key").alias("row_key"))
                   .join(known, "digest", "left_anti"), "misses", area)
    texts = source.select("row_key", "text").join(misses, "row_key").dropDuplicates(["row_key", "digest"]).select("digest", "text")
    counts = map_batches(texts, _count(file.suffix, content, words_apart), "digest string, n_tokens bigint")
    counts.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache)

    known = (spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
             .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))
    area.clear()
    return digests.join(known, "digest").select("id", "n_bytes", "n_tokens")
