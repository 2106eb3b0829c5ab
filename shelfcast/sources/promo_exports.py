"""Readers for the legacy and current headerless CSV exports of promotion documents."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.promo_documents import has_sentinel_begin, parse_date_prefix
from shelfcast.sources.files import scan_csv_positional


@dataclass(frozen=True)
class ExportSpec:
    """An export's name and layout. Dates are read as strings so that a malformed date nulls only that field."""

    feed: str
    separator: str
    schema: str

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        return scan_csv_positional(spark, path, self.schema, self.separator).withColumn(
            "feed", F.lit(self.feed)
        )


LEGACY_EXPORT = ExportSpec(
    "legacy",
    ";",
    "promo_label string, begin_text string, date_end string, item_id bigint, store_id bigint, "
    "price_before double, price_promo double",
)
CURRENT_EXPORT = ExportSpec(
    "current",
    ",",
    "store_id bigint, item_id bigint, promo_code int, begin_text string, date_end string, "
    "price_before double, price_promo double, doc_id string, uploaded_at string",
)


def read_promo_exports(
    spark: SparkSession, legacy_path: str, current_path: str
) -> DataFrame:
    """Union both exports into one typed DataFrame, dropping current-export rows with a sentinel begin date."""
    legacy_df = LEGACY_EXPORT.read(spark, legacy_path)
    current_df = CURRENT_EXPORT.read(spark, current_path).where(~has_sentinel_begin())
    return legacy_df.unionByName(current_df, allowMissingColumns=True).select(
        "feed",
        "store_id",
        "item_id",
        "promo_label",
        "promo_code",
        parse_date_prefix("begin_text").alias("date_begin"),
        parse_date_prefix("date_end").alias("date_end"),
        "price_before",
        "price_promo",
        "doc_id",
    )
