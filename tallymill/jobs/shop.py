"""Shop catalogue parsing and attribution of requests to users or guests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, isnotnull, struct, when

from tallymill.functions.json import parse_json
from tallymill.functions.text import split_literal
from tallymill.operators.joins import LookupTable
from tallymill.operators.parsing import decode_json

# Schema of the item service's response payload.
ITEM_TYPE = """struct<title string, sellPoint string, price bigint, image string,
                      cid bigint, status int, created bigint, updated bigint>"""

REQUEST_SCHEMA = """request_id bigint, ts timestamp, browser_id bigint, token string, op string,
                    item_id bigint, num int, user_id bigint, cart_cookie string"""


def decode_catalog(payloads: DataFrame) -> DataFrame:
    """Parse raw item service responses into typed item rows, dropping malformed payloads."""
    items = decode_json(payloads, "payload", ITEM_TYPE, "item").filter(
        isnotnull("item")
    )
    images = split_literal("item.image", ",", drop_empty=True)
    return items.select(
        "item_id",
        "item.title",
        col("item.sellPoint").alias("sell_point"),
        *[f"item.{name}" for name in ("price", "cid", "status", "created", "updated")],
        images.alias("images"),
        get(images, 0).alias("first_image"),
    )


def extract_current_prices(payloads: DataFrame) -> DataFrame:
    """Extract each item's ``price_current``, or null if unparseable. Malformed values in other fields are ignored."""
    price = parse_json("payload", "struct<price bigint>")["price"]
    return payloads.select("item_id", price.alias("price_current"))


def build_item_lookup(catalog: DataFrame) -> LookupTable:
    """Build a lookup from ``item_id`` to an ``item`` struct of the attributes copied to new cart line items."""
    details = struct(
        col("title").alias("item_title"),
        col("first_image").alias("item_image"),
        col("price").alias("item_price"),
    )
    return LookupTable(catalog.select("item_id", details.alias("item")), "item_id")


def build_token_lookup(requests: DataFrame) -> LookupTable:
    """Build a lookup from login token to ``token_user``, using the lowest user id if a token has several."""
    logins = requests.filter(
        (col("op") == "login") & (col("token") != "") & col("user_id").isNotNull()
    )
    return LookupTable(
        logins.groupBy("token").agg(F.min("user_id").alias("token_user")), "token"
    )


def with_owners(requests: DataFrame, token_lookup: LookupTable) -> DataFrame:
    """Add ``owner_kind`` and ``owner_id``: the user if the token is known, otherwise the browser as a guest."""
    owner_columns = {
        "owner_kind": when(isnotnull("token_user"), "user").otherwise("guest"),
        "owner_id": coalesce("token_user", "browser_id"),
    }
    return token_lookup.attach(requests).withColumns(owner_columns).drop("token_user")
