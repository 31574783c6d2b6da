"""DuckDB reference queries that define the expected output of the ``audits`` jobs."""

from string import ascii_lowercase, ascii_uppercase

from strongroom.jobs.wallet_sql import (
    ORDER_BY_LATEST_CHANGE,
    ORDER_BY_LATEST_LOAD,
    CURRENT_MATCH_CONDITION,
    VERSION_KEYS,
    PAYLOADS,
    hash_sql,
    latest_current_rows_sql,
)

DUPLICATE_KEY_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{family}' AS family, datastore, kh_key, ai_src_system, count(*) AS row_count,
        count(DISTINCT record_id) AS record_count, min(load_ts) AS first_load_ts, max(load_ts) AS last_load_ts
    FROM vault_{family}s WHERE kh_key IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""
    for family in ("hub", "link")
)

HASH_KEY_AUDIT = f"""
WITH records AS (
    SELECT DISTINCT record_id, datastore, kh_key, business_key,
        translate(trim(business_key, ' '), '{ascii_lowercase}', '{ascii_uppercase}') AS plain
    FROM vault_hubs),
whole AS (FROM records WHERE kh_key IS NOT NULL AND business_key IS NOT NULL)
SELECT record_id, issue, datastore, kh_key, business_key FROM (
    SELECT 'null_value' AS issue, * FROM records WHERE kh_key IS NULL OR business_key IS NULL
    UNION ALL SELECT 'wrong_hash', * FROM whole WHERE kh_key <> {hash_sql("business_key")}
    UNION ALL SELECT 'collision', * FROM whole r WHERE EXISTS (
        FROM whole o WHERE o.datastore = r.datastore AND o.kh_key = r.kh_key AND o.business_key <> r.business_key)
    UNION ALL SELECT 'variant', * FROM whole r WHERE EXISTS (
        FROM whole o WHERE o.datastore = r.datastore AND o.plain = r.plain AND o.business_key <> r.business_key))
"""

LINK_ORPHAN_AUDIT = " UNION ALL ".join(
    f"""
    SELECT datastore, 'kh_{parent}' AS parent_column, kh_{parent} AS missing_key, count(*) AS link_rows,
        min(load_ts) AS first_load_ts
    FROM vault_links WHERE kh_{parent} IS NOT NULL
        AND NOT EXISTS (FROM vault_hubs h WHERE h.datastore = 'hub_{hub}' AND h.kh_key = kh_{parent})
    GROUP BY ALL"""
    for parent, hub in [
        ("transaction", "transaction"),
        ("account", "account"),
        ("master", "account"),
        ("merchant", "merchant"),
        ("owner", "merchant"),
        ("provider", "provider"),
    ]
)

SATELLITE_COVERAGE_AUDIT = f"""
WITH model AS (
    SELECT satellite, CASE WHEN satellite LIKE 'sat_account%' THEN 'hub_account'
        WHEN satellite IN ('sat_payment', 'sat_mandate') THEN replace(satellite, 'sat_', 'lnk_')
        ELSE replace(satellite, 'sat_', 'hub_') END AS parent
    FROM (SELECT unnest({list(PAYLOADS)}) AS satellite)),
p AS (
    SELECT satellite, kh_key, true AS in_parent FROM model
    JOIN (SELECT datastore, kh_key FROM vault_hubs UNION SELECT datastore, kh_key FROM vault_links)
        ON datastore = parent
    WHERE kh_key IS NOT NULL),
s AS (
    SELECT datastore AS satellite, kh_key, count(*) FILTER (ai_current_flag = 1) AS current_rows
    FROM vault_sats WHERE kh_key IS NOT NULL GROUP BY ALL)
SELECT satellite AS datastore, count(in_parent) AS parent_keys, count(current_rows) AS satellite_keys,
    count(kh_key) FILTER (in_parent IS NULL) AS orphan_keys,
    count(kh_key) FILTER (current_rows IS NULL) AS undescribed_keys,
    count(in_parent) FILTER (current_rows = 0) AS closed_keys
FROM model LEFT JOIN (FROM p FULL JOIN s USING (satellite, kh_key)) USING (satellite) GROUP BY satellite
"""

CURRENT_FLAG_AUDIT = f"""
WITH members AS (
    SELECT {VERSION_KEYS}, count(*) AS row_count, count(*) FILTER (ai_current_flag = 1) AS current_rows,
        count(*) FILTER (ai_current_flag = 0) AS closed_rows, first(ai_current_flag {ORDER_BY_LATEST_LOAD}) AS last_flag
    FROM vault_sats WHERE kh_key IS NOT NULL GROUP BY ALL)
SELECT {VERSION_KEYS}, CASE WHEN current_rows > 1 THEN 'several_current'
    WHEN current_rows + closed_rows < row_count THEN 'bad_flag'
    WHEN current_rows = 0 AND datastore <> 'sat_mandate' THEN 'none_current'
    WHEN current_rows = 1 AND last_flag = 0 THEN 'stale_current' END AS issue, row_count, current_rows
FROM members WHERE issue IS NOT NULL
"""

_PAYLOADS_DIFFER = " OR ".join(
    f"s.{name} IS DISTINCT FROM t.{name}"
    for name in sorted({name for names in PAYLOADS.values() for name in names})
)
CHECKSUM_DRIFT_AUDIT = f"""
SELECT DISTINCT s.record_id AS staged_record_id, t.record_id AS current_record_id, s.datastore, s.kh_key, CASE
    WHEN ({_PAYLOADS_DIFFER}) AND s.ah_checksum = t.ah_checksum THEN 'missed_change'
    WHEN ({_PAYLOADS_DIFFER}) AND (s.ah_checksum IS NULL OR t.ah_checksum IS NULL) THEN 'hidden_by_null'
    WHEN NOT ({_PAYLOADS_DIFFER}) AND s.ah_checksum <> t.ah_checksum THEN 'false_change' END AS finding
FROM staged_sats s JOIN vault_sats t ON {CURRENT_MATCH_CONDITION} WHERE finding IS NOT NULL
"""

LANDING_RECONCILIATION = f"""
WITH due AS (
    SELECT {hash_sql("transaction_no")} AS kh_key, transaction_no, status FROM landed_transactions
    WHERE transaction_no IS NOT NULL AND landed_ts < '2025-03-01'
    QUALIFY row_number() OVER (PARTITION BY transaction_no {ORDER_BY_LATEST_CHANGE}) = 1),
hub AS (
    SELECT DISTINCT kh_key FROM vault_hubs
    WHERE datastore = 'hub_transaction' AND ai_src_system = 1 AND kh_key IS NOT NULL),
sat AS {latest_current_rows_sql("sat_transaction")}
SELECT * FROM (
    SELECT kh_key, CASE WHEN kh_key NOT IN (FROM hub) THEN 'not_in_hub' WHEN sat.record_id IS NULL THEN 'no_current_row'
        WHEN due.status IS DISTINCT FROM sat.status THEN 'status_differs' END AS finding,
        transaction_no, due.status AS landed_status, sat.status AS vault_status
    FROM due LEFT JOIN sat USING (kh_key))
WHERE finding IS NOT NULL
UNION ALL
SELECT kh_key, 'not_landed', NULL, NULL, status FROM hub LEFT JOIN sat USING (kh_key)
WHERE kh_key NOT IN (SELECT kh_key FROM due)
"""
