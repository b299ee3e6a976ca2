"""Web pages as WARC archives: records with their file and byte offset."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def archive_records(pages: DataFrame, id: str = "page_id", url: str = "url", body: str = "html", per_file: int = 1000) -> DataFrame:
    """Lay pages out as WARC/1.1 resource records in files of about ``per_file`` records.

    Returns a row for each page: ``file``, ``offset`` (bytes before the record in its file), ``id`` and ``record``, the
    record's text.  Pages are dealt to files by a hash and lie there by id, url and content.  A NULL url or body is
    empty.
    """
    files = -(-max(pages.count(), 1) // per_file)
    content, target = F.coalesce(F.col(body), F.lit("")), F.coalesce(F.col(url), F.lit(""))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:sha256:"), F.sha2(F.concat_ws("\n", F.col(id).cast("string"), target, content), 256),
        F.lit(">\r\nWARC-Target-URI: "), target, F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(content).cast("string"), F.lit("\r\n\r\n"), content, F.lit("\r\n\r\n"))
    laid = pages.select(F.pmod(F.xxhash64(id, url, body), F.lit(files)).cast("int").alias("file"), F.col(id).alias("id"), record.alias("record"))
    before = Window.partitionBy("file").orderBy("id", "record").rowsBetween(Window.unboundedPreceding, -1)
    return laid.select("file", F.coalesce(F.sum(F.octet_length("record").cast("long")).over(before), F.lit(0)).alias("offset"), "id", "record")
