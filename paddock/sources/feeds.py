"""Landed feed pages: unwrap their envelopes into one row per item.

A page body is JSON ``response.body.items.item`` holding a list of items, or
one object when the page has a single item. Empty ``items``, missing levels and
bodies that are not JSON (an HTML error page) give no items. Pages are read
from Parquet tables of landed responses, so a scan over many months and tracks
is an ordinary partition-pruned file scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.session import spread

ITEM_PATH = "$.response.body.items.item"


def item_list_text(body: Column) -> Column:
    """The items as JSON list text; a lone object becomes a one-item list, anything else null."""
    t = F.get_json_object(body, ITEM_PATH)
    head = F.substring(F.ltrim(t), 1, 1)
    return F.when(head == "{", F.concat(F.lit("["), t, F.lit("]"))).when(head == "[", t)


def has_body(body: Column) -> Column:
    """True when the page is JSON with a ``response.body`` object."""
    return F.get_json_object(body, "$.response.body").isNotNull()


def explode_items(pages: DataFrame, keep: list[str]) -> DataFrame:
    """One row per item: the ``keep`` columns, ``pos`` (0-based) and ``item`` (compact JSON text).

    Item text keeps its keys in order and its values' JSON types.
    """
    items = F.from_json(item_list_text(F.col("body")), "array<string>")
    out = spread(pages).select(*keep, F.posexplode(items).alias("pos", "item"))
    return out.withColumn("pos", F.col("pos").cast("int"))


def item_fields(items: DataFrame) -> DataFrame:
    """Add ``f``: the item as a map from field name to typed value."""
    return items.withColumn("f", F.from_json("item", "map<string,variant>"))


def feed_items(pages: DataFrame) -> DataFrame:
    """Every landed result page unwrapped: page identity, position and item text."""
    return explode_items(pages, ["feed", "meet", "month", "page", "fetched_at"])


def feed_scan(pages: DataFrame, start_date: str, end_date: str, meets: list[int] | None = None,
              first_page: int = 1, max_pages: int = 1000) -> DataFrame:
    """Result pages for the tracks, every whole month the date range touches, and a page range.

    The filters are plain column predicates, so they reach the Parquet reader
    (and prune partitions when the landing area is partitioned by month).
    """
    start_month = start_date[:7].replace("-", "")
    end_month = end_date[:7].replace("-", "")
    cond = ((F.col("month") >= start_month) & (F.col("month") <= end_month)
            & (F.col("page") >= first_page) & (F.col("page") < first_page + max_pages))
    if meets:
        cond = cond & F.col("meet").isin(*meets)
    return pages.where(cond)
