"""DuckDB SQL equivalents of the shop reports."""

_INTEGER_OR_NULL = (
    "coalesce(json_type({doc}, '$.' || name), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')"
)

GOODS_CATALOG_LOAD = f"""
SELECT item_id, item ->> 'title' AS title, item ->> 'sellPoint' AS sell_point,
       (item ->> 'price')::BIGINT AS price, (item ->> 'cid')::BIGINT AS cid, (item ->> 'status')::INT AS status,
       (item ->> 'created')::BIGINT AS created, (item ->> 'updated')::BIGINT AS updated,
       regexp_extract_all(item ->> 'image', '[^,]+') AS images, images[1] AS first_image
FROM (SELECT item_id, try_cast(payload AS JSON) AS item FROM goods_payloads)
WHERE json_type(item) = 'OBJECT' AND list_bool_and(
    [({_INTEGER_OR_NULL.format(doc="item")}) FOR name IN ['price', 'cid', 'status', 'created', 'updated']])
"""

_REQUESTS_WITH_OWNERS = """
SELECT DISTINCT requests.*, if(token_user IS NULL, 'guest', 'user') AS owner_kind,
       coalesce(token_user, browser_id) AS owner_id
FROM cart_requests requests
LEFT JOIN (SELECT token, min(user_id) AS token_user FROM cart_requests
           WHERE op = 'login' AND token <> '' GROUP BY token) USING (token)
"""

CART_REQUEST_OWNERS = (
    f"SELECT request_id, owner_kind, owner_id FROM ({_REQUESTS_WITH_OWNERS})"
)

_USER_CHANGES = f"""
SELECT owner_id AS user_id, item_id, ts, request_id, op, num FROM ({_REQUESTS_WITH_OWNERS})
WHERE owner_kind = 'user' AND item_id IS NOT NULL AND (op IN ('add', 'delete') OR op = 'set' AND num IS NOT NULL)
"""

CART_MERGE = f"""
WITH turns AS (
    SELECT *, row_number() OVER (ORDER BY ts, request_id) AS turn FROM ({_USER_CHANGES})
), live AS (
    SELECT * FROM turns
    QUALIFY turn > coalesce(max(turn) FILTER (op = 'delete') OVER (PARTITION BY user_id, item_id), 0)
), survivors AS (
    SELECT user_id, item_id, item_title, item_image, item_price, num, created, updated, 0 AS born
    FROM cart_lines ANTI JOIN (SELECT * FROM turns WHERE op = 'delete') USING (user_id, item_id)
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY id DESC) = 1
), lines AS (
    SELECT * FROM survivors
    UNION ALL
    SELECT user_id, item_id, title, first_image, price, 1, min(ts), min(ts), min(turn)
    FROM live JOIN ({GOODS_CATALOG_LOAD}) USING (item_id) ANTI JOIN survivors USING (user_id, item_id)
    WHERE op = 'add' GROUP BY 1, 2, 3, 4, 5
), applied AS (
    SELECT lines.*, op, turn, ts, live.num AS set_num,
           max(turn) FILTER (op = 'set') OVER (PARTITION BY lines.user_id, lines.item_id) AS last_set
    FROM lines LEFT JOIN live ON live.user_id = lines.user_id AND live.item_id = lines.item_id AND turn > born
)
SELECT user_id, item_id, item_title, item_image, item_price,
       coalesce(max(set_num) FILTER (turn = last_set), max(num))
           + count(*) FILTER (turn > coalesce(last_set, 0)) AS num,
       created, coalesce(max(ts), max(updated)) AS updated
FROM applied GROUP BY ALL
"""

GUEST_CART_LINES = f"""
WITH cookies AS (
    SELECT DISTINCT request_id, browser_id, json_extract(try_cast(cart_cookie AS JSON), '$[*]') AS entries
    FROM cart_requests
), entries AS (
    SELECT request_id, browser_id, generate_subscripts(entries, 1) - 1 AS place, unnest(entries) AS entry
    FROM cookies
), sound AS (
    SELECT * FROM entries
    QUALIFY bool_and(json_type(entry) = 'OBJECT' AND list_bool_and(
        [({_INTEGER_OR_NULL.format(doc="entry")}) FOR name IN ['itemId', 'itemPrice', 'num', 'created', 'updated']]
    )) OVER (PARTITION BY request_id)
)
SELECT request_id, place::INT AS "position", browser_id, (entry ->> 'itemId')::BIGINT AS item_id,
       entry ->> 'itemTitle' AS item_title, entry ->> 'itemImage' AS item_image,
       (entry ->> 'itemPrice')::BIGINT AS item_price, (entry ->> 'num')::BIGINT AS num,
       make_timestamptz((entry ->> 'created')::BIGINT * 1000) AS created,
       make_timestamptz((entry ->> 'updated')::BIGINT * 1000) AS updated
FROM sound
"""

CART_LISTING = """
SELECT id, user_id, row_number() OVER (PARTITION BY user_id ORDER BY created DESC, id DESC)::INT AS "position",
       item_id, item_title, num, (coalesce(item_price, 0) * 0.01)::VARCHAR AS price_text
FROM cart_lines
"""

CART_TOTALS = """
SELECT user_id, count(*) AS n_lines, coalesce(sum(item_price * num), 0)::BIGINT AS total_cents,
       format('{}{:,}.{:02d}', if(total_cents < 0, '-', ''), abs(total_cents) // 100, abs(total_cents) % 100)
           AS total_text
FROM cart_lines GROUP BY user_id
"""

CART_PRICE_DRIFT = """
WITH prices AS (
    SELECT item_id, (item ->> 'price')::BIGINT AS price_current
    FROM (SELECT item_id, try_cast(payload AS JSON) AS item FROM goods_payloads)
    WHERE json_type(item, '$.price') IN ('BIGINT', 'UBIGINT')
)
SELECT id, user_id, item_id, item_price AS price_saved, price_current,
       (price_current - item_price) * num AS drift_cents
FROM cart_lines LEFT JOIN prices USING (item_id) WHERE item_price IS DISTINCT FROM price_current
"""

CART_CATALOG_MEMBERSHIP = f"""
SELECT id, user_id, item_id, item_id IN (SELECT item_id FROM ({GOODS_CATALOG_LOAD})) AS in_catalog
FROM cart_lines
"""

CART_LINE_HISTORY = f"""
SELECT user_id, item_id, num_saved, ts, request_id, op, num AS num_requested
FROM (SELECT user_id, item_id, arg_max(num, id)::BIGINT AS num_saved FROM cart_lines GROUP BY 1, 2)
FULL JOIN ({_USER_CHANGES}) USING (user_id, item_id)
"""

CART_DATABASE_TRANSFER = "SELECT * FROM cart_lines"

ITEM_ACTIVITY = """
WITH saved AS (
    SELECT item_id, count(*) AS lines, sum(num)::BIGINT AS units FROM cart_lines GROUP BY item_id
), requested AS (
    SELECT item_id, count(DISTINCT request_id) FILTER (op = 'add') AS adds,
           count(DISTINCT request_id) FILTER (op = 'delete') AS deletes
    FROM cart_requests WHERE item_id IS NOT NULL GROUP BY item_id
)
SELECT item_id, goods_payloads.item_id IS NOT NULL AS in_goods, coalesce(lines, 0) AS saved_lines,
       coalesce(units, 0) AS saved_units, coalesce(adds, 0) AS request_adds,
       coalesce(deletes, 0) AS request_deletes
FROM goods_payloads FULL JOIN saved USING (item_id) FULL JOIN requested USING (item_id)
"""

CART_ACTIVITY_UNION = """
SELECT 'saved' AS origin, user_id, item_id, num, id, item_price, created FROM cart_lines
UNION ALL BY NAME
SELECT 'request' AS origin, user_id, item_id, num, request_id, ts, op FROM cart_requests
"""
