"""Shards, chat logs, archive audits and the pipeline as a whole."""

import corpus_pipeline
from pyspark.sql import functions as F

from paylake.llm.chat import maximal_conversations
from paylake.llm.fixity import audit_replica
from paylake.llm.sharding import write_shards
from paylake.llm.warc import archive_records


def test_shards_hold_every_record_once_and_evenly(spark, scratch):
    docs = spark.range(1003).select("id", F.when(F.col("id") % 7 > 0, F.repeat(F.lit("é"), F.col("id").cast("int"))).alias("text"), F.lit(1).alias("shard"))
    written = write_shards(spark, docs.union(docs.limit(2)), scratch + "/a", shards=4, bucket_bytes=100_000).collect()
    assert sorted(r.id for r in written) == sorted([*range(1003), 0, 1])
    slots = {s: sorted(r.slot for r in written if r.shard == s) for s in range(4)}
    assert all(v == list(range(len(v))) and len(v) in (251, 252) for v in slots.values())
    order = [r.id for r in sorted(written, key=lambda r: (r.shard, r.slot))]
    assert order != sorted(order)
    assert write_shards(spark, docs.limit(0), scratch + "/b").count() == 0


# All conversations here are made up for the test.
def test_snapshots_collapse_into_the_longest_log(spark):
    log = [("user", "hi"), ("assistant", "hello <|im_end|>"), ("user", None), (None, "ok")]
    logs = {1: log[:2], 2: log, 3: log, 4: [("user", "hi"), ("assistant", "other")], 5: log[1:3], 6: log[:1]}
    rows = [(c, t, role, text) for c, turns in logs.items() for t, (role, text) in enumerate(turns)]
    long = [(7, t, "user", str(t)) for t in range(600)] + [(8, t, "user", str(t)) for t in range(599)]
    turns = spark.createDataFrame(rows + rows[:3] + long, "conv_id long, turn int, role string, text string")
    got = {(r.conv_id, r.part): (r.n_turns, r.text) for r in maximal_conversations(turns).collect()}
    assert {k: v[0] for k, v in got.items()} == {(2, 0): 4, (4, 0): 2, (5, 0): 2, (7, 0): 256, (7, 1): 256, (7, 2): 88}
    assert got[2, 0][1] == ("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello < |im_end|><|im_end|>\n"
                            "<|im_start|>user\n<|im_end|>\n<|im_start|>unknown\nok<|im_end|>\n")
    assert maximal_conversations(turns.limit(0)).count() == 0


def test_audit_finds_exactly_the_damaged_records(spark):
    pages = spark.range(500).select(F.col("id").alias("page_id"), F.when(F.col("id") != 3, F.lit("http://x.example")).alias("url"),
                                    F.when(F.col("id") != 4, F.repeat(F.lit("è"), F.col("id").cast("int"))).alias("html"))
    archive = archive_records(pages, per_file=100)
    rows = sorted(archive.collect())
    for a, b in zip(rows, rows[1:]):  # records follow each other without gaps
        assert b.offset == (a.offset + len(a.record.encode()) if a.file == b.file else 0)
    # The damage below is deliberate.
    bad = {(r.file, r.offset) for r in rows if r.id in (4, 77, 450)}
    lost = {(r.file, r.offset) for r in rows if r.id == 99}
    replica = [(r.file, r.offset, r.record + "x" * ((r.file, r.offset) in bad)) for r in rows if (r.file, r.offset) not in lost]
    replica = spark.createDataFrame(replica + [(99, 0, "more")], "file int, offset long, record string")
    found = audit_replica(spark, archive, replica, range_bytes=2048).collect()
    assert {(r.file, r.offset, r.status) for r in found} == (
        {(*p, "changed") for p in bad} | {(*p, "missing") for p in lost} | {(99, 0, "extra")})
    assert audit_replica(spark, archive, archive).count() == 0
    assert audit_replica(spark, replica.limit(0), replica.limit(0)).count() == 0


def test_pipeline_over_odd_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), odd_dir).dtypes == docs.dtypes, name
    result = corpus_pipeline.run(spark, odd_dir)
    assert 0 < result.count() < docs.count()
    assert result.where("n_tokens = 0").count() == 0


def test_shards_of_records_with_any_column_names(spark, scratch):
    docs = spark.range(200).select("id", F.lit("same").alias("text"), F.col("id").alias("chance"), F.lit("x").alias("Shard"), F.lit(1).alias("record"))
    written = write_shards(spark, docs, scratch + "/a", shards=3, bucket_bytes=200, spread=F.col("id"))
    assert sorted(written.columns) == ["chance", "id", "record", "shard", "slot", "text"]
    assert sorted((r.id, r.chance, r.record) for r in written.collect()) == [(i, i, 1) for i in range(200)]


def test_secrets_go_whatever_other_columns_are_called(spark):
    # The password is made up for the test.
    docs = spark.createDataFrame([(1, "password = Xk29vbQ7zz", 21, "a", "b"), (2, None, None, None, None)],
                                 "doc_id long, text string, n_chars long, spans string, redacted string")
    rows = corpus_pipeline.secret_redaction(spark, docs, "").orderBy("doc_id")
    assert [tuple(r) for r in rows.collect()] == [(1, "[SECRET]", 8, "a", "b"), (2, None, None, None, None)]
