"""Guest carts, stored in a browser cookie as a JSON array of line items."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    forall,
    isnotnull,
    lit,
    posexplode,
    struct,
    unix_millis,
)

from tallymill.functions.dates import from_epoch_millis
from tallymill.functions.json import format_json
from tallymill.jobs import carts, shop
from tallymill.operators.joins import reindex
from tallymill.operators.ordering import collect_by_key, add_row_numbers
from tallymill.operators.parsing import decode_json
from tallymill.operators.sets import dedupe_by_key

# The subset of line item fields read from the cookie; timestamps are epoch milliseconds.
COOKIE_TYPE = """array<struct<itemId bigint, itemTitle string, itemImage string, itemPrice bigint,
                              num bigint, created bigint, updated bigint>>"""


def decode_cookies(df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Explode ``cart_cookie`` into one row per line item, with its ``position``. Malformed cookies yield no rows."""
    decoded = decode_json(
        df.filter(isnotnull("cart_cookie")), "cart_cookie", COOKIE_TYPE, "lines"
    )
    lines = decoded.filter(forall("lines", isnotnull)).select(
        *keep_columns, posexplode("lines").alias("position", "line")
    )
    return lines.select(
        *keep_columns,
        "position",
        col("line.itemId").alias("item_id"),
        col("line.itemTitle").alias("item_title"),
        col("line.itemImage").alias("item_image"),
        col("line.itemPrice").alias("item_price"),
        "line.num",
        from_epoch_millis("line.created").alias("created"),
        from_epoch_millis("line.updated").alias("updated"),
    )


def encode_cookies(lines: DataFrame, browsers: DataFrame) -> DataFrame:
    """Serialize each browser's line items to a ``cart_cookie``, ordered by ``position`` and keeping null fields.

    Every ``browser_id`` in ``browsers`` gets a row, so that the cookie of an emptied cart is overwritten too.
    """
    line = struct(
        lit(None).cast("long").alias("id"),
        lit(None).cast("long").alias("userId"),
        col("item_id").alias("itemId"),
        col("item_title").alias("itemTitle"),
        col("item_image").alias("itemImage"),
        col("item_price").alias("itemPrice"),
        "num",
        unix_millis("created").alias("created"),
        unix_millis("updated").alias("updated"),
    )
    lines_by_browser = collect_by_key(lines, "browser_id", "position", line, "lines")
    cookies = lines_by_browser.select(
        "browser_id", format_json("lines").alias("cart_cookie")
    )
    return reindex(
        cookies, browsers.select("browser_id").distinct(), "browser_id"
    ).fillna("[]")


def opening_lines(requests: DataFrame) -> DataFrame:
    """Return the valid line items of each browser's earliest cookie, deduplicated by item."""
    with_cookie = requests.select(
        "browser_id", "ts", "request_id", "cart_cookie"
    ).filter(isnotnull("cart_cookie"))
    first_cookies = dedupe_by_key(
        with_cookie, "browser_id", ["ts", "request_id"], keep="first"
    )
    valid_lines = decode_cookies(first_cookies, ["browser_id"]).dropna(
        subset=["item_id", "num"]
    )
    return dedupe_by_key(
        valid_lines, ["browser_id", "item_id"], "position", keep="first"
    )


def merge_requests(requests: DataFrame, payloads: DataFrame) -> DataFrame:
    """Replay guest requests to build each browser's cart. New line items are appended; logins have no effect."""
    changes = carts.cart_changes(requests, shop.build_token_lookup(requests), "guest")
    item_lookup = shop.build_item_lookup(shop.decode_catalog(payloads))
    initial_lines = opening_lines(requests).withColumnRenamed(
        "position", "cookie_position"
    )
    lines = carts.replay(initial_lines, changes, item_lookup, "browser_id")
    numbered_lines = add_row_numbers(
        lines, [asc_nulls_first("added"), "cookie_position"], by="browser_id"
    )
    return numbered_lines.select(
        "browser_id", "item_id", col("position").cast("int"), *carts.LINE_COLUMNS
    )
