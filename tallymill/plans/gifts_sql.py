"""DuckDB SQL equivalents of the campaign contribution reports."""

from tallymill.functions.patterns import EMAIL_PATTERN
from tallymill.plans.feeds_sql import LOOKUP_LOAD

_CONTRIBUTIONS = """
SELECT cand_nm, contbr_st, contb_receipt_amt AS amount,
       cand_nm = 'Velmoru, Tiskal' AS to_velmoru, cand_nm = 'Drazhun, Okkemi' AS to_drazhun,
       CASE WHEN contbr_occupation IN ('INFORMATION REQUESTED', 'INFORMATION REQUESTED PER BEST EFFORTS',
                                       'INFORMATION REQUESTED (BEST EFFORTS)') THEN 'NOT PROVIDED'
            WHEN contbr_occupation = 'C.E.O.' THEN 'CEO' ELSE contbr_occupation END AS occupation,
       CASE WHEN contbr_employer IN ('INFORMATION REQUESTED', 'INFORMATION REQUESTED PER BEST EFFORTS')
            THEN 'NOT PROVIDED'
            WHEN contbr_employer IN ('SELF', 'SELF EMPLOYED') THEN 'SELF-EMPLOYED'
            ELSE contbr_employer END AS employer
FROM contributions WHERE contb_receipt_amt > 0
"""

_MAIN_CANDIDATE_CONTRIBUTIONS = (
    f"SELECT * FROM ({_CONTRIBUTIONS}) WHERE to_velmoru OR to_drazhun"
)

_TOTALS_AND_SHARES = """
coalesce(sum(amount) FILTER (to_velmoru), 0)::DECIMAL(22, 2) AS velmoru_total,
coalesce(sum(amount) FILTER (to_drazhun), 0)::DECIMAL(22, 2) AS drazhun_total,
velmoru_total::DOUBLE / sum(amount) AS velmoru_share, drazhun_total::DOUBLE / sum(amount) AS drazhun_share
"""

OCCUPATION_PARTY_TOTALS = f"""
SELECT occupation, (sum(amount) FILTER (lookup_value = 'Heron'))::DECIMAL(22, 2) AS heron,
       (sum(amount) FILTER (lookup_value = 'Lynx'))::DECIMAL(22, 2) AS lynx
FROM ({_CONTRIBUTIONS}) JOIN ({LOOKUP_LOAD}) ON feed = 'parties' AND lookup_key = cand_nm
WHERE occupation IS NOT NULL AND lookup_value IN ('Heron', 'Lynx') GROUP BY 1 HAVING sum(amount) > 2000000
"""

TOP_DONOR_GROUPS = f"""
SELECT cand_nm, kind,
       row_number() OVER (PARTITION BY cand_nm, kind ORDER BY sum(amount) DESC, name)::INT AS "rank",
       name, sum(amount)::DECIMAL(22, 2) AS total
FROM (SELECT *, unnest(['occupation', 'employer']) AS kind, unnest([occupation, employer]) AS name
      FROM ({_MAIN_CANDIDATE_CONTRIBUTIONS}))
WHERE name IS NOT NULL GROUP BY cand_nm, kind, name QUALIFY "rank" <= if(kind = 'occupation', 7, 10)
"""

CONTRIBUTION_SIZE_SHARES = f"""
SELECT bin_low, bin_high, count(*) FILTER (to_velmoru) AS velmoru_count,
       count(*) FILTER (to_drazhun) AS drazhun_count, {_TOTALS_AND_SHARES}
FROM (SELECT (10 ** k)::BIGINT // 10 AS bin_low, (10 ** k)::BIGINT AS bin_high FROM range(8) powers(k))
LEFT JOIN ({_MAIN_CANDIDATE_CONTRIBUTIONS}) ON amount > bin_low AND amount <= bin_high GROUP BY 1, 2
"""

CONTRIBUTION_STATE_SHARES = f"""
SELECT contbr_st, {_TOTALS_AND_SHARES}
FROM ({_MAIN_CANDIDATE_CONTRIBUTIONS}) WHERE contbr_st IS NOT NULL GROUP BY 1 HAVING sum(amount) > 100000
"""

DECILE_BUCKET_STATS = """
WITH amounts AS (
    SELECT contb_receipt_amt AS amount FROM contributions WHERE contb_receipt_amt IS NOT NULL
), sorted AS (
    SELECT list(amount ORDER BY amount) AS v, [k * (count(*) - 1) FOR k IN range(1, 10)] AS tenths FROM amounts
), edges AS (
    SELECT [v[t // 10 + 1] * (10 - t % 10) + coalesce(v[t // 10 + 2], 0) * (t % 10) FOR t IN tenths] AS tenfold
    FROM sorted
)
SELECT len([edge FOR edge IN tenfold IF edge < amount * 10])::INT AS bin, count(*) AS n_gifts,
       min(amount) AS min_amount, max(amount) AS max_amount, sum(amount)::DECIMAL(22, 2) AS total
FROM (SELECT amount, (SELECT tenfold FROM edges) AS tenfold FROM amounts) GROUP BY 1
"""

AMOUNT_DESCRIBE = """
SELECT grouping(name) = 1 AS is_overall, coalesce(name, 'All') AS cand_nm, count(*) AS n, avg(x) AS mean,
       stddev_samp(x) AS std, min(x) AS min_amount, quantile_cont(x, 0.25) AS p25,
       quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_amount
FROM (SELECT cand_nm AS name, contb_receipt_amt::DOUBLE AS x FROM contributions) WHERE x IS NOT NULL
GROUP BY ROLLUP (name) HAVING grouping(name) = 1 OR name IS NOT NULL
"""

AMOUNT_DEMEAN = """
SELECT contribution_id, count(contb_receipt_amt) OVER peers AS group_count,
       avg(contb_receipt_amt) OVER peers AS group_mean, contb_receipt_amt::DOUBLE - group_mean AS demeaned
FROM contributions WINDOW peers AS (PARTITION BY cand_nm, contbr_st)
"""

_SIZE_FLAGS = ", ".join(
    f"if(contb_receipt_amt > {10**k // 10} AND contb_receipt_amt <= {10**k}, 1, 0) AS size_{k}"
    for k in range(8)
)

CONTRIBUTION_INDICATORS = f"""
WITH candidates AS (
    SELECT coalesce(list(DISTINCT cand_nm ORDER BY cand_nm), []) AS known FROM contributions
    WHERE cand_nm IS NOT NULL
)
SELECT contribution_id, [if(name = cand_nm, 1, 0) FOR name IN known] AS cand_flags, {_SIZE_FLAGS}
FROM (SELECT *, (SELECT known FROM candidates) AS known FROM contributions)
"""

DUPLICATE_CONTRIBUTIONS = """
SELECT contribution_id, min(contribution_id) OVER same AS first_id, count(*) OVER same AS copies,
       contribution_id > first_id AS is_duplicate, contribution_id = max(contribution_id) OVER same AS is_last
FROM contributions
WINDOW same AS (PARTITION BY cand_nm, contbr_nm, contbr_st, contb_receipt_amt, contb_receipt_dt)
"""

_COLUMN_TYPES = {
    "contribution_id": "bigint",
    "cand_nm": "string",
    "contbr_nm": "string",
    "contbr_st": "string",
    "contbr_employer": "string",
    "contbr_occupation": "string",
    "contb_receipt_amt": "decimal(12,2)",
    "contb_receipt_dt": "date",
    "memo_text": "string",
}

CONTRIBUTION_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {position} AS "position", '{data_type}' AS data_type,
               count({name}) AS n_filled, count(*) - count({name}) AS n_null,
               count(DISTINCT {name}) AS n_distinct
        FROM contributions"""
    for position, (name, data_type) in enumerate(_COLUMN_TYPES.items())
)

LARGEST_CONTRIBUTIONS = """
SELECT cand_nm, contbr_st,
       row_number() OVER (PARTITION BY cand_nm, contbr_st
                          ORDER BY contb_receipt_amt DESC, contribution_id)::INT AS "rank",
       contribution_id, contbr_nm, contb_receipt_amt
FROM contributions WHERE cand_nm IS NOT NULL AND contbr_st IS NOT NULL AND contb_receipt_amt IS NOT NULL
QUALIFY "rank" <= 5
"""

CONTRIBUTIONS_SORTED = """
SELECT contribution_id,
       row_number() OVER (ORDER BY contb_receipt_amt DESC NULLS LAST, contribution_id) - 1 AS "position",
       contb_receipt_amt
FROM contributions
"""

CONTRIBUTION_SLICES = f"""
WITH sorted AS (SELECT *, count(*) OVER () AS n FROM ({CONTRIBUTIONS_SORTED}))
SELECT slice, contribution_id, "position", contb_receipt_amt
FROM (SELECT *, unnest(['head', 'middle', 'tail']) AS slice, unnest([0, n // 2, n - 10]) AS start FROM sorted)
WHERE "position" - start BETWEEN 0 AND 9
"""

CANDIDATE_TAIL_AMOUNTS = """
SELECT cand_nm, n, amounts[n * 5 // 100 + 1] AS low_amount, amounts[n * 95 // 100 + 1] AS high_amount
FROM (SELECT cand_nm, count(contb_receipt_amt) AS n, list_sort(list(contb_receipt_amt)) AS amounts
      FROM contributions WHERE cand_nm IS NOT NULL GROUP BY 1)
"""

REFUND_MATCHES = """
SELECT refund.contribution_id AS contribution_id_refund, gift.contribution_id AS contribution_id_gift,
       contbr_nm, contbr_st, cand_nm, refund.contb_receipt_amt AS contb_receipt_amt_refund,
       gift.contb_receipt_amt AS contb_receipt_amt_gift,
       gift.contb_receipt_amt = -refund.contb_receipt_amt AS same_size
FROM contributions refund JOIN contributions gift USING (contbr_nm, contbr_st, cand_nm)
WHERE refund.contb_receipt_amt < 0 AND gift.contb_receipt_amt > 0 AND contbr_nm <> ''
"""

CONTRIBUTIONS_CSV_EXPORT = """
SELECT contribution_id, nullif(cand_nm, 'NULL') AS cand_nm, nullif(contbr_nm, 'NULL') AS contbr_nm,
       contb_receipt_amt, contb_receipt_dt, nullif(memo_text, 'NULL') AS memo_text
FROM contributions
"""

EMAIL_EXTRACTION = f"""
WITH stretches AS (
    SELECT contribution_id, generate_subscripts(found, 1) - 1 AS match_no, unnest(found) AS stretch
    FROM (SELECT *, regexp_extract_all(memo_text, '(?s).*?{EMAIL_PATTERN}') AS found FROM contributions)
), matches AS (
    SELECT *, regexp_extract(stretch, '{EMAIL_PATTERN}') AS address,
           sum(length(stretch)) OVER (PARTITION BY contribution_id ORDER BY match_no) AS end_at
    FROM stretches
)
SELECT contribution_id, match_no::INT AS match_no, (end_at - length(address))::INT AS start_at, address,
       unnest(regexp_extract(address, '{EMAIL_PATTERN}', ['username', 'domain', 'suffix']))
FROM matches
"""

EMAIL_REDACTION = rf"""
SELECT contribution_id, regexp_matches(memo_text, '{EMAIL_PATTERN}') AS has_address,
       regexp_replace(memo_text, '{EMAIL_PATTERN}', 'REDACTED', 'g') AS redacted,
       regexp_replace(memo_text, '{EMAIL_PATTERN}', 'Username: \1, Domain: \2, Suffix: \3', 'g') AS rewritten
FROM contributions
"""

DONOR_NAME_PARTS = r"""
SELECT contribution_id,
       [regexp_replace(piece, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') FOR piece IN string_split(name, ',')] AS pieces,
       array_to_string(pieces, '::') AS joined, (strpos(name, ',') - 1)::INT AS comma_at,
       (len(pieces) - 1)::INT AS n_commas, regexp_extract_all(replace(name, ',', ''), '[^ \t-\r]+') AS words,
       CASE WHEN name = '' THEN '' ELSE array_to_string(
           [CASE WHEN NOT regexp_matches(name[i], '\pL') THEN name[i]
                 WHEN i > 1 AND regexp_matches(name[i - 1], '\pL') THEN lower(name[i])
                 ELSE upper(name[i]) END FOR i IN range(1, length(name) + 1)], '') END AS title_case
FROM (SELECT contribution_id, contbr_nm AS name FROM contributions)
"""

EMPLOYER_CANDIDATE_PIVOT = """
WITH cells AS (
    SELECT contbr_employer AS employer, cand_nm, sum(contb_receipt_amt) AS total, count(*) AS n_gifts
    FROM contributions WHERE contb_receipt_amt > 0 AND contbr_employer IS NOT NULL AND cand_nm IS NOT NULL
    GROUP BY CUBE (1, 2) HAVING count(*) > 0
), grid AS (
    SELECT employer, unnest((SELECT list(cand_nm) FROM cells WHERE employer IS NULL)) AS cand_nm
    FROM cells WHERE cells.cand_nm IS NULL
)
SELECT grid.*, coalesce(total, 0)::DECIMAL(22, 2) AS total, coalesce(n_gifts, 0) AS n_gifts
FROM grid LEFT JOIN cells
  ON grid.employer IS NOT DISTINCT FROM cells.employer AND grid.cand_nm IS NOT DISTINCT FROM cells.cand_nm
"""
