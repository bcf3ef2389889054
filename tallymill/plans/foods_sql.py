"""DuckDB reference queries for the food reports."""

FOODS = """
SELECT doc_no, try_cast(record ->> 'id' AS BIGINT) AS id, record ->> 'description' AS food,
       record ->> 'group' AS fgroup, record ->> 'manufacturer' AS manufacturer, record
FROM (SELECT doc_no, try_cast(doc AS JSON) AS record FROM food_docs)
WHERE json_type(record, '$.id') IN ('BIGINT', 'UBIGINT')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY doc_no DESC) = 1
"""

ENTRIES = f"""
WITH listed AS (
    SELECT * EXCLUDE (record), json_extract(record, '$.nutrients[*]') AS entries FROM ({FOODS})
)
SELECT doc_no, id, food, fgroup, manufacturer, entry ->> 'description' AS nutrient,
       entry ->> 'group' AS nutgroup, entry ->> 'units' AS units,
       CASE WHEN json_type(entry, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (entry ->> 'value')::DOUBLE END AS "value",
       count(*) AS copies
FROM (SELECT *, unnest(CASE WHEN len(entries) > 0 THEN entries ELSE [NULL] END) AS entry FROM listed)
GROUP BY ALL
"""

FOOD_NUTRIENT_LOAD = f"SELECT * EXCLUDE (doc_no, copies) FROM ({ENTRIES})"

FOOD_LOAD_AUDIT = f"""
SELECT count(*) AS n_docs,
       count(*) - count(*) FILTER (json_type(try_cast(doc AS JSON), '$.id') IN ('BIGINT', 'UBIGINT'))
           AS n_rejected_docs,
       (SELECT coalesce(sum(copies - 1), 0)::BIGINT FROM ({ENTRIES})) AS n_duplicate_entries
FROM food_docs
"""

NUTRIENT_GROUP_MEDIANS = f"""
SELECT nutrient, fgroup, count("value") AS n_values, median("value") AS median_value
FROM ({ENTRIES}) WHERE nutrient IS NOT NULL AND fgroup IS NOT NULL GROUP BY 1, 2
"""

RICHEST_FOODS = f"""
SELECT nutgroup, nutrient, "value", id, substr(food, 1, 50) AS food
FROM ({ENTRIES}) WHERE nutrient IS NOT NULL AND nutgroup IS NOT NULL AND "value" IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY nutgroup, nutrient ORDER BY "value" DESC, doc_no) = 1
"""

NUTRIENT_WIDE_TABLE = f"""
SELECT id, max("value") FILTER (nutrient = 'Protein') AS protein, max("value") FILTER (nutrient = 'Fat') AS fat,
       max("value") FILTER (nutrient = 'Water') AS water, max("value") FILTER (nutrient = 'Zinc') AS zinc
FROM (SELECT *, nutrient IN ('Protein', 'Fat', 'Water', 'Zinc') AS is_key FROM ({ENTRIES}))
GROUP BY id HAVING count(*) FILTER (is_key) = count(DISTINCT nutrient) FILTER (is_key)
"""
