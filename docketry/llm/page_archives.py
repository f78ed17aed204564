"""Store web pages in WARC archives with payload deduplication."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.llm.corpus import deduplicate_by_id, materialize_and_clean_shuffle
from docketry.llm.warc_source import read_warc, write_warc
from docketry.sources.scratch import scratch_scope
from docketry.sources.storage import Location

_PAGE_ID_HEADER = "page_id=Page-Id"
# The WARC 1.1 profile for a record whose payload is identical to that of an earlier record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def archive_pages(
    pages: DataFrame,
    archive_dir: Location,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per page (`page_id`, `url`, `html`), with the UTF-8 encoded HTML as its payload.

    Among pages with identical payloads of at least `min_revisit_bytes`, the smallest `page_id` is written as a response
    and the others as revisits that refer to it; smaller pages are always responses. A null `html` is treated as empty,
    a null `url` defaults to `urn:page:<page_id>`, and an empty DataFrame produces an empty directory. Ids and extra
    columns are handled as in `corpus`.
    """
    html = (
        F.coalesce(F.col("html").cast("string"), F.lit(""))
        .cast("binary")
        .alias("payload")
    )
    pages = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), html
    )
    pages = deduplicate_by_id(pages, "page_id", "payload")
    capture_time = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    with scratch_scope():
        large_pages = pages.filter(F.length("payload") >= min_revisit_bytes)
        digests = materialize_and_clean_shuffle(
            large_pages.select("page_id", F.sha2("payload", 256).alias("digest"))
        )
        groups = digests.groupBy("digest").agg(
            F.min("page_id").alias("original"), F.count("*").alias("n_pages")
        )
        duplicates = digests.join(
            materialize_and_clean_shuffle(groups.filter("n_pages > 1")), "digest"
        ).filter("page_id != original")
        is_revisit = F.col("original").isNotNull()
        records = pages.join(
            materialize_and_clean_shuffle(duplicates.select("page_id", "original")),
            "page_id",
            "left",
        ).select(
            "page_id",
            F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
            _record_id(F.col("page_id"), capture_time).alias("record_id"),
            F.lit(f"{capture_time:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
            F.coalesce("url", F.concat(F.lit("urn:page:"), "page_id")).alias(
                "target_uri"
            ),
            F.concat(F.lit("sha1:"), base32_sha1(F.col("payload"))).alias(
                "payload_digest"
            ),
            _record_id(F.col("original"), capture_time).alias("refers_to"),
            F.when(is_revisit, _REVISIT_PROFILE).alias("profile"),
            F.lit("application/http; msgtype=response").alias("content_type"),
            F.concat(F.lit(_HTTP_HEAD), F.length("payload")).alias("http_head"),
            F.when(~is_revisit, F.col("payload")).alias("payload"),
        )
        write_warc(records, archive_dir, header_columns=_PAGE_ID_HEADER)


def list_archived_pages(spark: SparkSession, archive_dir: Location) -> DataFrame:
    """Return `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to` (a `page_id`) for each record.

    Size and digest are computed from the stored payload. Revisits take both from the response they refer to, and get
    nulls if that response is not in `archive_dir`.
    """

    def read_records(record_type: str, **options: bool) -> DataFrame:
        df = read_warc(
            spark,
            archive_dir,
            F.col("record_type") == record_type,
            header_columns=_PAGE_ID_HEADER,
            **options,
        )
        return df.withColumn("page_id", F.col("page_id").cast("long"))

    payload_stats = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": base32_sha1(F.col("payload")),
    }
    responses_with_stats = read_records("response").withColumns(payload_stats)
    responses = materialize_and_clean_shuffle(
        responses_with_stats.select(
            "page_id", *payload_stats, "record_type", "record_id"
        )
    )
    revisits = read_records("revisit", payloads=False).selectExpr(
        "page_id", "record_type", "refers_to AS record_id"
    )
    resolved = revisits.join(
        responses.selectExpr("record_id", "page_id AS refers_to", *payload_stats),
        "record_id",
        "left",
    )
    return responses.unionByName(resolved, allowMissingColumns=True).drop("record_id")


def base32_sha1(data: Column) -> Column:
    """Return the SHA-1 digest in uppercase Base32, as used in WARC. Ten hex digits map to eight Base32 characters."""
    digits = (
        F.lpad(F.conv(F.substring(F.sha1(data), start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    )
    return F.translate(
        F.concat(*digits),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _record_id(page_id: Column, capture_time: datetime) -> Column:
    """Return a deterministic, name-based UUID, so a revisit can refer to a record written by another task."""
    digest = F.md5(F.concat(F.lit(f"{capture_time.isoformat()} "), page_id))
    return F.regexp_replace(
        digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
