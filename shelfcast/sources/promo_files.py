"""Promotion documents delivered to the drop folders as chain-wide files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import text
from shelfcast.operators.rows import ARRIVAL_ORDER, add_global_row_number, union_by_name
from shelfcast.sources.csv_feeds import TEXT, CsvFeed, Field, FieldType, read_feed

# For these types, unparseable values become null and the line is kept for downstream document validation.
_ID = FieldType(text.parse_integer)
_CODE = FieldType(lambda value: text.parse_integer(value).try_cast("int"))
_DATE = FieldType(text.parse_date)
_PRICE = FieldType(text.parse_decimal)
_LABEL = FieldType(TEXT.parse, keeps_spaces=True)

INBOX = CsvFeed(
    "promo_inbox",
    (
        Field("store_id", _ID, "store_id"),
        Field("item_id", _ID, "Item"),
        Field("promo_code", _CODE, "PromoTypeCode"),
        Field("begin_text", TEXT, "DateBegin"),
        Field("date_end", _DATE, "DateEnd"),
        Field("price_before", _PRICE, "SalePriceBeforePromo"),
        Field("price_promo", _PRICE, "SalePriceTimePromo"),
        Field("doc_id", TEXT, "doc_id"),
    ),
    per_store=False,
)
CURRENT = CsvFeed(
    "promo_current",
    (
        *(Field(field.column, field.kind) for field in INBOX.fields),
        Field("uploaded_text", TEXT),
    ),
    per_store=False,
)
LEGACY = CsvFeed(
    "promo_legacy",
    (
        Field("promo_label", _LABEL),
        Field("begin_text", TEXT),
        Field("date_end", _DATE),
        Field("item_id", _ID),
        Field("store_id", _ID),
        Field("price_before", _PRICE),
        Field("price_promo", _PRICE),
    ),
    per_store=False,
    separator=";",
)


def read_promo_files(files_df: DataFrame, *feeds: CsvFeed) -> DataFrame:
    """Read the lines with a non-null `store_id` as `promo_docs` rows, assigning `seq` in file and line order."""
    feed_dfs = (
        read_feed(files_df, feed).withColumn(
            "feed", F.lit(feed.folder.removeprefix("promo_"))
        )
        for feed in feeds
    )
    return add_global_row_number(
        union_by_name(*feed_dfs).where("store_id IS NOT NULL"), ARRIVAL_ORDER, "seq"
    ).drop("file_path", "line_no")
