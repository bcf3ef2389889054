"""Create a deliberately corrupted copy of a dataset for fuzz testing. All corruption is synthetic."""

import math
import random
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Columns with no value constraints, by table.
CORRUPTIBLE_COLUMNS = {
    "access_log": "host city ip ts url http_status bytes_sent",
    "report_lines": "line_text",
    "import_lines": "line_text",
    "goods_payloads": "payload",
    "cart_lines": "user_id item_id item_title item_image item_price num created updated",
    "cart_requests": "browser_id token op item_id num user_id cart_cookie",
    "daily_bars": "symbol trade_date open_px high_px low_px close_px volume",
    "outlet_days": "outlet_id district report_date sold energy_in energy_out",
    "contributions": "cand_nm contbr_nm contbr_st contbr_occupation contb_receipt_amt contb_receipt_dt memo_text",
    "food_docs": "doc",
    "book_similarities": "book_id1 book_id2 sim_score",
    "documents": "text",
    "embeddings": "embedding",
}

FUZZ_TOKENS = [
    *"\",\t \r\\|:\x01\x0b\x85\xa0 🙂é-0.?&=@{}[]'%#/",
    '""',
    "::",
    "NULL",
    "NA",
    "\\N",
    "e5",
    "$1",
]


def write_corrupted_copy(source_dir: str, target_dir: Path, seed: int) -> str:
    """Copy the tables, corrupting about 10% of values. Null-free columns stay null-free; duplicates stay identical."""
    for name, columns in CORRUPTIBLE_COLUMNS.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        records = table.to_pylist()
        for record in records:
            rng = random.Random(f"{seed} {record}")
            for column in columns.split():
                if record[column] is not None and rng.random() < 0.1:
                    variants = _get_corrupted_variants(
                        record[column],
                        table[column].type,
                        rng,
                        is_line=column == "line_text",
                    )
                    record[column] = rng.choice(
                        variants + [None] * (table[column].null_count > 0)
                    )
        random.Random(seed).shuffle(records)
        pq.write_table(
            pa.Table.from_pylist(records, table.schema), target_dir / f"{name}.parquet"
        )
    return str(target_dir)


def _get_corrupted_variants(
    value, data_type: pa.DataType, rng: random.Random, is_line: bool
) -> list:
    if pa.types.is_string(data_type):
        index = rng.randint(0, len(value))
        token = rng.choice(FUZZ_TOKENS if is_line else [*FUZZ_TOKENS, "\n", "\r\n"])
        mutations = [
            value[:index] + token + value[index:],
            value[:index] + value[index + 1 :],
        ]
        return ["", token, token + value, value + token, *mutations * 3]
    if pa.types.is_floating(data_type):
        return [math.nan, math.inf, -math.inf, 0.0, -0.0, -3.5, 1e-7, 123456.789]
    if pa.types.is_integer(data_type):
        return [0, -1, 1, 2**29, -(2**29)]
    if pa.types.is_decimal(data_type):
        return [
            Decimal(text)
            for text in (
                "0.00",
                "0.01",
                "1.00",
                "10000000.00",
                "9999999999.99",
                "-9999999999.99",
            )
        ]
    if pa.types.is_timestamp(data_type):
        return [value + timedelta(microseconds=123), value - timedelta(days=20_000)]
    if pa.types.is_date(data_type):
        return [date(1500, 2, 3), date(2015, 1, 1), date(9999, 12, 31)]
    return [
        [],
        value[:5],
        [None, *value[1:]],
        [math.nan, *value[1:]],
        [0.0] * len(value),
        [*value, 1.0],
    ]
