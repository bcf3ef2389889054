"""Tests for cart merges against a sequential replay of the requests. The malformed JSON is synthetic."""

import json
import re

import pytest
from tallymill.jobs import guest_carts, shop
from tests.helpers import rows, table, write_table


def test_malformed_payloads_yield_no_item_but_may_yield_a_price(spark):
    texts = [
        '{"image":" a,,b"}',
        '{"image":","}',
        "{}",
        '{"price":"ask"}',
        '{"price":5,"cid":"x"}',
        "<html>",
        None,
    ]
    payloads = table(spark, "item_id long, payload string", enumerate(texts))
    items = rows(shop.decode_catalog(payloads), "item_id", "images", "first_image")
    assert items == [(0, [" a", "b"], " a"), (1, [], None), (2, None, None)]
    assert rows(shop.extract_current_prices(payloads).dropna()) == [(4, 5)]


def test_malformed_line_item_invalidates_entire_cookie(spark):
    malformed = [
        '[{"itemId":1},{"num":"two"}]',
        '[{"itemId":1},null]',
        '[{"itemId":1},3]',
        '{"itemId":1}',
        "%5B",
        "",
    ]
    cookies = table(
        spark,
        "n int, cart_cookie string",
        enumerate(['[{"itemId":1},{}]', "[]", None, *malformed]),
    )
    assert rows(
        guest_carts.decode_cookies(cookies, ["n"]), "n", "position", "item_id"
    ) == [(0, 0, 1), (0, 1, None)]
