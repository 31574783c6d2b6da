"""DuckDB SQL queries that reproduce the results of the jobs in ``loading``."""

from strongroom.jobs.wallet_sql import (
    LATEST_ACCOUNTS,
    PAYLOADS,
    hash_sql,
    loaded_datastore_sql,
    loaded_hub_or_link_sql,
    loaded_satellite_sql,
    datastore_rows_sql,
)

_HUB_LINK_COLUMNS = "record_id, kh_key, ai_src_system, load_ts"
_VERSION_COLUMNS = "record_id, kh_key, ah_checksum, ai_current_flag, load_ts"
_SLOT_JOIN_CONDITION = "s.ax_sub_sequence = t.ax_sub_sequence"

HUB_LOAD = f"SELECT {_HUB_LINK_COLUMNS}, business_key FROM {loaded_hub_or_link_sql('hubs', 'hub_account')}"

LINK_LOAD = f"SELECT {_HUB_LINK_COLUMNS}, kh_account, kh_merchant FROM {loaded_hub_or_link_sql('links', 'lnk_mandate')}"

SAME_AS_LINK_LOAD = f"SELECT {_HUB_LINK_COLUMNS}, kh_account, kh_master FROM {loaded_hub_or_link_sql('links', 'lnk_same_account')}"

SATELLITE_LOAD = f"SELECT {_VERSION_COLUMNS}, balance, credit_limit FROM {loaded_datastore_sql('sat_account_financial')}"

MULTI_ACTIVE_SATELLITE_LOAD = f"""
SELECT record_id, kh_key, ax_sub_sequence, ah_checksum, ai_current_flag, load_ts, card_kind, card_last4
FROM {loaded_datastore_sql("sat_account_card", same_slot=_SLOT_JOIN_CONDITION)}
"""

LINK_SATELLITE_LOAD = f"SELECT {_VERSION_COLUMNS}, cadence, amount FROM {loaded_datastore_sql('sat_mandate', expires='true')}"

_CARD_SETS = loaded_satellite_sql(
    datastore_rows_sql("vault_sats", "sat_account_card"),
    "kept",
    _SLOT_JOIN_CONDITION,
    expires="kh_key IN (SELECT kh_key FROM kept)",
)
MULTI_ACTIVE_SET_LOAD = f"""
WITH kept AS (
    FROM staged_sats WHERE datastore = 'sat_account_card' AND kh_key IS NOT NULL AND ax_sub_sequence IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY kh_key, ax_sub_sequence ORDER BY record_id DESC) = 1)
SELECT record_id, kh_key, ax_sub_sequence, ah_checksum, ai_current_flag, card_kind, card_last4 FROM {_CARD_SETS}
"""

TABLE_LOAD = f"SELECT {_VERSION_COLUMNS}, status, txn_ts, memo FROM {loaded_datastore_sql('sat_transaction')}"

LOAD_CHANGE_FEED = """
WITH s AS (SELECT record_id, kh_key, ah_checksum, cadence, amount FROM staged_sats WHERE datastore = 'sat_mandate'),
t AS (
    SELECT record_id, kh_key, ah_checksum, cadence, amount FROM vault_sats
    WHERE datastore = 'sat_mandate' AND ai_current_flag = 1),
feed AS (
    SELECT 'insert_new' AS action, * FROM s WHERE NOT EXISTS (FROM t WHERE t.kh_key = s.kh_key)
    UNION ALL SELECT 'insert_changed', s.* FROM s JOIN t ON t.kh_key = s.kh_key AND t.ah_checksum <> s.ah_checksum
    UNION ALL SELECT 'close_changed', t.* FROM s JOIN t ON t.kh_key = s.kh_key AND t.ah_checksum <> s.ah_checksum
    UNION ALL SELECT 'close_absent', * FROM t WHERE NOT EXISTS (FROM s WHERE t.kh_key = s.kh_key))
SELECT * FROM feed WHERE NOT EXISTS (
    FROM feed f WHERE f.action = 'close_changed' AND (SELECT count(*) FROM s WHERE s.kh_key = f.kh_key) > 1)
"""

MULTI_SYSTEM_HUB_LOAD = """
SELECT datastore, kh_key, ai_src_system, record_id, load_ts, business_key FROM staged_hubs s
WHERE kh_key IS NOT NULL AND ai_src_system IS NOT NULL AND NOT EXISTS (
    FROM vault_hubs t WHERE t.datastore = s.datastore AND t.kh_key = s.kh_key AND t.ai_src_system = s.ai_src_system)
QUALIFY row_number() OVER (PARTITION BY datastore, kh_key, ai_src_system ORDER BY record_id) = 1
"""

_MISSING_PARENT_COUNT = " + ".join(
    f"(kh_{hub} IS NOT NULL AND NOT EXISTS (FROM hubs h WHERE h.datastore = 'hub_{hub}' AND h.kh_key = kh_{hub}))::INT"
    for hub in ("transaction", "account", "merchant", "provider")
)
LINK_LOAD_PARENT_CHECK = f"""
WITH hubs AS (FROM vault_hubs UNION ALL FROM staged_hubs),
checked AS (
    SELECT DISTINCT record_id, kh_key, {_MISSING_PARENT_COUNT} AS missing_parents
    FROM staged_links WHERE datastore = 'lnk_payment')
SELECT record_id, kh_key,
    CASE WHEN kh_key IN (SELECT kh_key FROM vault_links WHERE datastore = 'lnk_payment' AND ai_src_system = 1)
        THEN 'present' WHEN kh_key IS NULL OR missing_parents > 0 THEN 'held' ELSE 'inserted' END AS outcome,
    missing_parents
FROM checked
"""

_VALID_MERCHANTS_LOAD = loaded_satellite_sql(
    datastore_rows_sql("vault_sats", "sat_merchant"),
    "(SELECT * EXCLUDE (defect, reason) FROM screened WHERE reason IS NULL)",
)
SATELLITE_LOAD_QUARANTINE = f"""
WITH inspected AS (
    SELECT DISTINCT *, CASE WHEN kh_key IS NULL THEN 'null_key' WHEN ah_checksum IS NULL THEN 'null_checksum'
        WHEN ai_current_flag IS DISTINCT FROM 1 THEN 'not_current' END AS defect
    FROM staged_sats WHERE datastore = 'sat_merchant'),
screened AS (
    SELECT *, CASE WHEN defect IS NOT NULL THEN defect WHEN count(DISTINCT ah_checksum) OVER rivals > 1 THEN 'conflict'
        WHEN record_id < max(record_id) OVER rivals THEN 'repeat' END AS reason
    FROM inspected WINDOW rivals AS (PARTITION BY kh_key, defect))
SELECT reason, record_id, kh_key, ah_checksum, ai_current_flag, name, status FROM screened WHERE reason IS NOT NULL
UNION ALL
SELECT NULL, record_id, kh_key, ah_checksum, ai_current_flag, name, status FROM {_VALID_MERCHANTS_LOAD}
"""


def _load_twice_sql(satellite: str) -> str:
    second_batch_sql = f"""(
        SELECT '{satellite}' AS datastore, record_id, {hash_sql("account_no")} AS kh_key, 1 AS ai_current_flag,
            {hash_sql(*PAYLOADS[satellite])} AS ah_checksum, TIMESTAMP '2025-05-01' AS load_ts,
            {", ".join(PAYLOADS[satellite])}
        FROM {LATEST_ACCOUNTS} WHERE op IS DISTINCT FROM 'D')"""
    return f"""
    SELECT datastore, record_id, kh_key, ah_checksum, ai_current_flag, load_ts,
        date_trunc('month', load_ts)::DATE AS load_month, province, city, postal_code, status, tier
    FROM {loaded_satellite_sql(loaded_datastore_sql(satellite), second_batch_sql)}"""


PARTITIONED_SATELLITE_LOAD = " UNION ALL ".join(
    map(_load_twice_sql, ["sat_account_location", "sat_account_operational"])
)
