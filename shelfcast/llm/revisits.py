"""Resolve "not modified" revisit records to their original responses.

A crawler stores no body for a 304. The content comes from the latest earlier full response for the same canonical
URL, provided the validators match, and its headers are updated according to HTTP caching rules (RFC 9111).
Only headers and ids are shuffled. Payloads stay in the archives until `with_payloads` joins them in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.components import Materializer
from shelfcast.llm.urls import canonicalize_url
from shelfcast.llm.warc import scan_archives
from shelfcast.storage.scratch import materialize_lookup, working_tables

# Connection-specific headers and headers that describe the stored payload. A 304 must not update either kind.
HOP_BY_HOP_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)
PAYLOAD_HEADERS = (
    "content-digest",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)
_SORT_COLUMNS = ("canonical_url", "captured_at", "is_revisit", "record_id", "row")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in `records`, which must have the `read_records` schema.

    The original is the latest complete status 200 response captured at or before the revisit, with ties broken by
    highest record id. `outcome` is the first of these that applies:

    - "unplaced": the revisit has no URL or no valid timestamp;
    - "no_earlier_response";
    - "validator_mismatch": the ETags (or Last-Modified dates, if an ETag is missing) or the payload digests differ;
    - "unverified": the two records have no validator in common;
    - "resolved": the only outcome that populates `headers`, `payload_bytes` and `payload_sha256`.

    Also returns `record_id`, `url`, `canonical_url`, `captured_at`, `original_id` and `original_at`. Duplicate
    revisits are preserved. Other records and columns are ignored, and empty input gives an empty result.

    Records may have been lost in corrupt sections of an archive, so each such section also produces a row, with the
    outcome "damaged_archive" and `<path>#<record_no>` as its `record_id`.
    """
    is_not_modified = F.coalesce(
        F.col("profile").contains("server-not-modified"), F.col("status") == 304
    )
    is_revisit = (F.col("record_type") == "revisit") & is_not_modified
    is_complete = ~F.col("is_partial").eqNullSafe(True) & F.col("payload").isNotNull()
    is_original = (
        (F.col("record_type") == "response") & (F.col("status") == 200) & is_complete
    )
    is_corrupt = F.col("error").isNotNull()
    with working_tables(records.sparkSession) as store:
        captures = store(
            records.where(is_revisit | is_original | is_corrupt).select(
                F.monotonically_increasing_id().alias("row"),
                F.expr(
                    "IF(error IS NULL, record_id, concat_ws('#', path, record_no)) AS record_id"
                ),
                is_corrupt.alias("is_damage"),
                "url",
                canonicalize_url(F.col("url")).alias("canonical_url"),
                "captured_at",
                (F.col("record_type") == "revisit").alias("is_revisit"),
                F.coalesce("headers", F.create_map().cast("map<string, string>")).alias(
                    "headers"
                ),
                "payload_digest",
                F.octet_length("payload").cast("long").alias("payload_bytes"),
                F.sha2("payload", 256).alias("payload_sha256"),
            )
        )
        metadata = F.struct(
            "record_id",
            "captured_at",
            "headers",
            "payload_digest",
            "payload_bytes",
            "payload_sha256",
        )
        originals = captures.where("NOT is_revisit")
        originals = originals.select(
            F.col("row").alias("original_row"), metadata.alias("original")
        )
        revisits = captures.where("is_revisit OR is_damage").join(
            _as_of_join_originals(captures, store), "row", "left"
        )
        # Unmatched revisits use their own row id as the join key. It matches nothing and avoids skew from null keys.
        revisits = revisits.withColumn(
            "original_row", F.coalesce("original_row", "row")
        )
        joined = revisits.join(originals, "original_row", "left")

        is_resolved = F.col("outcome") == "resolved"
        return materialize_lookup(
            joined.withColumn("outcome", _resolution_status()).select(
                "record_id",
                "url",
                "canonical_url",
                "captured_at",
                "outcome",
                F.col("original.record_id").alias("original_id"),
                F.col("original.captured_at").alias("original_at"),
                F.when(
                    is_resolved,
                    merge_headers(F.col("original.headers"), F.col("headers")),
                ).alias("headers"),
                F.when(is_resolved, F.col("original.payload_bytes")).alias(
                    "payload_bytes"
                ),
                F.when(is_resolved, F.col("original.payload_sha256")).alias(
                    "payload_sha256"
                ),
            )
        )


def resolve_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the not-modified revisits in all web archives under `data_dir`."""
    return resolve_revisits(scan_archives(spark, data_dir))


def with_payloads(revisits: DataFrame, records: DataFrame) -> DataFrame:
    """Return the resolved rows from `resolve_revisits`, each joined to the `payload` of its original response.

    Duplicate revisits are preserved, duplicate or null payloads add no rows, and any `payload` column is replaced.
    """
    payloads = records.where("record_type = 'response'").select(
        F.sha2("payload", 256).alias("payload_sha256"), "payload"
    )
    payloads = materialize_lookup(payloads.dropDuplicates(["payload_sha256"]))
    return revisits.drop("payload").join(payloads, "payload_sha256")


def merge_headers(stored_headers: Column, new_headers: Column) -> Column:
    """Merge a 304's headers into the stored headers, skipping those that it must not update."""
    connection_headers = F.split(
        F.lower(F.coalesce(new_headers["connection"], F.lit(""))), r"[\s,]+"
    )
    excluded_names = F.concat(
        F.lit([*HOP_BY_HOP_HEADERS, *PAYLOAD_HEADERS]), connection_headers
    )
    allowed_updates = F.map_filter(
        new_headers, lambda name, _: ~F.array_contains(excluded_names, name)
    )
    return F.map_zip_with(
        stored_headers, allowed_updates, lambda _, old, new: F.coalesce(new, old)
    )


def _as_of_join_originals(captures: DataFrame, store: Materializer) -> DataFrame:
    """As-of join revisits to their originals, returning each revisit's `row` and `original_row`.

    Captures are range-partitioned by URL and time, so a heavily crawled URL is spread across many tasks.
    The latest response is forward-filled within each partition, falling back to the URL's last in earlier partitions.
    """
    events = captures.select(*_SORT_COLUMNS).dropna(
        subset=["canonical_url", "captured_at"]
    )
    events = events.repartitionByRange(*_SORT_COLUMNS).sortWithinPartitions(
        *_SORT_COLUMNS
    )
    events = store(
        events.select(
            "canonical_url",
            "is_revisit",
            "row",
            F.spark_partition_id().alias("range"),
            F.monotonically_increasing_id().alias("place"),
        )
    )
    response_row = F.when(~F.col("is_revisit"), F.col("row"))
    within_partition = (
        Window.partitionBy("canonical_url", "range")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prior_partitions = (
        Window.partitionBy("canonical_url")
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_responses = store(
        events.groupBy("canonical_url", "range")
        .agg(
            F.max_by("row", F.when(~F.col("is_revisit"), F.col("place"))).alias(
                "last_row"
            )
        )
        .withColumn(
            "inherited_row", F.last("last_row", ignorenulls=True).over(prior_partitions)
        )
        .drop("last_row")
        .dropna()
    )
    return (
        events.withColumn(
            "own_row", F.last(response_row, ignorenulls=True).over(within_partition)
        )
        .where("is_revisit")
        .join(prior_responses, ["canonical_url", "range"], "left")
        .select("row", F.coalesce("own_row", "inherited_row").alias("original_row"))
    )


def _resolution_status() -> Column:
    def normalize_etag(headers_col: str) -> Column:
        """Return the ETag without its `W/` prefix, for the weak comparison that conditional requests use."""
        return F.regexp_replace(F.col(headers_col)["etag"], "^W/", "")

    def extract_algorithm(digest_col: str) -> Column:
        return F.substring_index(F.lower(digest_col), ":", 1)

    same_date = (
        F.col("headers")["last-modified"] == F.col("original.headers")["last-modified"]
    )
    same_version = F.coalesce(
        normalize_etag("headers") == normalize_etag("original.headers"), same_date
    )
    same_algorithm = extract_algorithm("payload_digest") == extract_algorithm(
        "original.payload_digest"
    )
    same_digest = F.when(
        same_algorithm, F.lower("payload_digest") == F.lower("original.payload_digest")
    )
    return (
        F.when(F.col("is_damage"), "damaged_archive")
        .when(F.isnull("canonical_url") | F.isnull("captured_at"), "unplaced")
        .when(F.isnull("original"), "no_earlier_response")
        .when(~same_version | ~same_digest, "validator_mismatch")
        .when(same_version | same_digest, "resolved")
        .otherwise("unverified")
    )
