"""Column expressions for the shop's business logic."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from docmart.entities import DEVICE_FLAGS, DEVICES, OPEN_STATUSES
from docmart.functions.lists import holds

CHECKOUT_PAGE = "/checkout"


def decode_flags(flags: Mapping[str, str], default: str) -> Column:
    """Return the first label whose flag column is true, or ``default`` if there is none."""
    return F.coalesce(
        *[F.when(F.col(flag), label) for label, flag in flags.items()], F.lit(default)
    )


def device_label() -> Column:
    """Decode a session's one-hot device flags into a label, defaulting to 'other'."""
    return decode_flags(dict(zip(DEVICES, DEVICE_FLAGS)), default="other")


def has_purchase() -> Column:
    """Return whether a session's actions contain a purchase. The result is never null."""
    return holds("actions", "purchase")


def is_open() -> Column:
    """Return whether a ticket is open or pending, or null if its status is null."""
    return F.col("status").isin(*OPEN_STATUSES)


def is_product_page(page: Column) -> Column:
    return page.rlike(r"^/products/\d+\z")


def product_shown(page: Column) -> Column:
    """Extract the product id from a page path, e.g. 'prod_107' from '/products/107'. Other pages give null."""
    return F.when(
        is_product_page(page), F.replace(page, F.lit("/products/"), F.lit("prod_"))
    )


def products_viewed() -> Column:
    """Return the product ids viewed in a session, in visit order and including duplicates."""
    return F.array_compact(F.transform("pages_visited", product_shown))
