"""DuckDB SQL queries that reproduce the results of the jobs in ``maintenance``."""

from strongroom.jobs.wallet_sql import (
    ORDER_BY_LATEST_CHANGE,
    ORDER_BY_LATEST_LOAD,
    LATEST_ACCOUNTS,
    VERSION_KEYS,
    PAYLOADS,
    VERSION_WINDOW,
    hash_sql,
    hash_or_null_sql,
    loaded_satellite_sql,
)

_VERSION_KEY_JOIN_CONDITION = """o.datastore = v.datastore AND o.kh_key = v.kh_key
    AND o.ax_sub_sequence IS NOT DISTINCT FROM v.ax_sub_sequence"""
_LATER_VERSION_CONDITION = f"{_VERSION_KEY_JOIN_CONDITION} AND (o.load_ts > v.load_ts OR (o.load_ts = v.load_ts AND o.record_id > v.record_id))"

LOAD_ROLLBACK = f"""
SELECT datastore, record_id, kh_key, ax_sub_sequence, load_ts,
    CASE WHEN EXISTS (FROM vault_sats o WHERE {_VERSION_KEY_JOIN_CONDITION} AND o.load_ts >= '2025-02-23' AND o.ai_current_flag = 1)
        AND NOT EXISTS (FROM vault_sats o WHERE {_LATER_VERSION_CONDITION} AND o.load_ts < '2025-02-23')
        THEN 1 ELSE ai_current_flag END AS ai_current_flag
FROM vault_sats v WHERE datastore <> 'sat_mandate' AND load_ts < '2025-02-23'
"""

CURRENT_FLAG_REPAIR = f"""
SELECT record_id, datastore, kh_key, ax_sub_sequence, v.ai_current_flag AS old_flag,
    CASE WHEN kh_key IS NULL OR (datastore = 'sat_mandate' AND v.ai_current_flag = 0) THEN 0
        ELSE (row_number() OVER (PARTITION BY {VERSION_KEYS} {ORDER_BY_LATEST_LOAD}) = 1)::INT END AS ai_current_flag
FROM (SELECT DISTINCT * FROM vault_sats) v
"""

CHECKSUM_REPAIR = " UNION ALL ".join(
    f"""
    SELECT DISTINCT record_id, datastore, kh_key, ai_current_flag, v.ah_checksum AS old_checksum,
        {hash_sql(*payload)} AS ah_checksum
    FROM vault_sats v WHERE datastore = '{satellite}' AND (v.ah_checksum IS NULL OR (
        v.ah_checksum <> {hash_sql(*payload)} AND {hash_sql(*payload)} <> md5(repeat('~', {len(payload)}))))"""
    for satellite, payload in PAYLOADS.items()
)

DUPLICATE_KEY_REPAIR = " UNION ALL ".join(
    f"""
    SELECT '{table_type}' AS family, datastore, record_id, kh_key, ai_src_system FROM vault_{table_type}s
    QUALIFY kh_key IS NULL
        OR row_number() OVER (PARTITION BY datastore, kh_key, ai_src_system ORDER BY load_ts, record_id) = 1"""
    for table_type in ("hub", "link")
)

MISSING_PARENT_REPAIR = f"""
WITH used AS (
    SELECT load_ts, unnest([kh_transaction, kh_account, kh_master, kh_merchant, kh_owner, kh_provider]) AS kh_key,
        'hub_' || unnest(['transaction', 'account', 'account', 'merchant', 'merchant', 'provider']) AS datastore
    FROM vault_links),
landed AS (
    SELECT DISTINCT unnest([transaction_no, account_no, merchant_code, provider_code]) AS business_key,
        'hub_' || unnest(['transaction', 'account', 'merchant', 'provider']) AS hub
    FROM landed_transactions)
SELECT datastore, kh_key, 1 AS ai_src_system, min(load_ts) AS load_ts, business_key
FROM (FROM used ANTI JOIN vault_hubs USING (datastore, kh_key))
LEFT JOIN landed ON hub = datastore AND kh_key = {hash_or_null_sql("business_key")}
WHERE kh_key IS NOT NULL GROUP BY datastore, kh_key, business_key
"""

SATELLITE_COMPACTION = f"""
WITH islands AS (
    SELECT *, if(kh_key IS NULL OR ah_checksum IS NULL, record_id, NULL) AS alone, row_number() OVER {VERSION_WINDOW}
        - row_number() OVER (PARTITION BY {VERSION_KEYS}, ah_checksum ORDER BY load_ts, record_id) AS island
    FROM (SELECT DISTINCT * FROM vault_sats))
SELECT first(record_id ORDER BY load_ts, record_id) AS record_id, {VERSION_KEYS}, ah_checksum, min(load_ts) AS load_ts,
    (count(*) FILTER (ai_current_flag = 1) > 0)::INT AS ai_current_flag, count(*) AS merged_versions
FROM islands GROUP BY {VERSION_KEYS}, ah_checksum, island, alone
"""

HISTORY_ARCHIVE = f"""
SELECT CASE WHEN ai_current_flag = 0 AND EXISTS (FROM vault_sats o WHERE {_LATER_VERSION_CONDITION} AND o.load_ts < '2025-02-01')
    THEN 'archive' ELSE 'active' END AS store, datastore, record_id, kh_key, load_ts, ai_current_flag
FROM vault_sats v
"""

SATELLITE_SPLIT = f"""
WITH old AS (SELECT DISTINCT * FROM vault_sats WHERE datastore = 'sat_transaction' AND kh_key IS NOT NULL),
parts AS (
    SELECT 'sat_transaction_state' AS datastore, record_id, kh_key, load_ts, {hash_sql("status")} AS ah_checksum FROM old
    UNION ALL SELECT 'sat_transaction_note', record_id, kh_key, load_ts, {hash_sql("txn_ts", "memo")} FROM old),
kept AS (
    FROM parts QUALIFY ah_checksum IS DISTINCT FROM
        lag(ah_checksum) OVER (PARTITION BY datastore, kh_key ORDER BY load_ts, record_id))
SELECT *, (row_number() OVER (PARTITION BY datastore, kh_key {ORDER_BY_LATEST_LOAD}) = 1
    AND kh_key IN (SELECT kh_key FROM old WHERE old.ai_current_flag = 1))::INT AS ai_current_flag
FROM kept
"""

_PARENTS = ("transaction", "account", "merchant", "provider")
_ALL_PARENTS_RESOLVED = " AND ".join(
    f"(kh_{parent} IS NULL OR of_{parent}.business_key IS NOT NULL)"
    for parent in _PARENTS
)
_NEW_PARENT_KEYS = ", ".join(
    hash_or_null_sql(f"of_{parent}.business_key", "sha256") + f" AS new_{parent}"
    for parent in _PARENTS
)
_NEW_KEY = hash_sql(
    *[f"of_{parent}.business_key" for parent in _PARENTS], function="sha256"
)
_PARENT_LOOKUP_JOINS = " ".join(
    f"LEFT JOIN known of_{parent} ON of_{parent}.datastore = 'hub_{parent}' AND of_{parent}.kh_key = kh_{parent}"
    for parent in _PARENTS
)
HASH_KEY_MIGRATION = f"""
WITH known AS (
    SELECT datastore, kh_key, max(business_key) AS business_key FROM vault_hubs
    GROUP BY datastore, kh_key HAVING count(DISTINCT business_key) = 1)
SELECT DISTINCT record_id, l.kh_key AS old_key, CASE WHEN {_ALL_PARENTS_RESOLVED} THEN {_NEW_KEY} END AS new_key, {_NEW_PARENT_KEYS}
FROM vault_links l {_PARENT_LOOKUP_JOINS} WHERE l.datastore = 'lnk_payment'
"""

_ERASURE_MASKED_COLUMNS = ", ".join(
    f"CASE WHEN NOT erased THEN {column} END AS {column}"
    for column in ("name", "birth_date", "email", "province", "city", "postal_code")
)
ACCOUNT_ERASURE = f"""
WITH deleted AS (SELECT {hash_sql("account_no")} AS kh_key FROM {LATEST_ACCOUNTS} WHERE op = 'D')
SELECT datastore, record_id, kh_key, ah_checksum, ai_current_flag, erased, {_ERASURE_MASKED_COLUMNS}
FROM (SELECT *, EXISTS (FROM deleted d WHERE d.kh_key = v.kh_key) AS erased FROM vault_sats v)
WHERE datastore IN ('sat_account_personal', 'sat_account_location')
"""

_EVOLVED_SATELLITE = f"""(
    SELECT record_id, kh_key, {hash_sql("amount", "fee", "NULL")} AS ah_checksum, ai_current_flag, load_ts, amount, fee,
        NULL::VARCHAR AS memo
    FROM vault_sats WHERE datastore = 'sat_payment')"""
_LATEST_PAYMENTS = f"""(
    SELECT record_id, {hash_sql("transaction_no", "account_no", "merchant_code", "provider_code")} AS kh_key,
        {hash_sql("amount", "fee", "memo")} AS ah_checksum, 1 AS ai_current_flag, landed_ts AS load_ts, amount, fee, memo
    FROM landed_transactions WHERE transaction_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY kh_key {ORDER_BY_LATEST_CHANGE}) = 1)"""
SATELLITE_SCHEMA_EVOLUTION = (
    f"FROM {loaded_satellite_sql(_EVOLVED_SATELLITE, _LATEST_PAYMENTS)}"
)
