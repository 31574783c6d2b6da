"""DuckDB reference queries defining the expected output of the ``staging`` jobs."""

from strongroom.jobs.wallet_sql import (
    ACCOUNT_PARTS,
    ORDER_BY_LATEST_CHANGE,
    LATEST_ACCOUNTS,
    PAYLOADS,
    hash_sql,
    hash_or_null_sql,
    loaded_satellite_sql,
)

STAGE_TRANSACTIONS = f"""
SELECT DISTINCT record_id,
    {hash_or_null_sql("transaction_no")} AS kh_transaction, {hash_or_null_sql("account_no")} AS kh_account,
    {hash_or_null_sql("merchant_code")} AS kh_merchant, {hash_or_null_sql("provider_code")} AS kh_provider,
    {hash_sql("transaction_no", "account_no", "merchant_code", "provider_code")} AS kh_payment,
    {hash_sql("status", "txn_ts", "memo")} AS transaction_checksum, {hash_sql("amount", "fee")} AS payment_checksum,
    1 AS ai_src_system, 1 AS ai_current_flag
FROM landed_transactions WHERE transaction_no IS NOT NULL
"""

STAGE_ACCOUNT_SATELLITES = " UNION ALL ".join(f"""
    SELECT 'sat_account_{part}' AS datastore, {hash_sql("account_no")} AS kh_key, record_id,
        {hash_sql(*PAYLOADS["sat_account_" + part])} AS ah_checksum, 1 AS ai_current_flag
    FROM {LATEST_ACCOUNTS} WHERE op IS DISTINCT FROM 'D'""" for part in ACCOUNT_PARTS)

STAGE_ACCOUNT_CARDS = f"""
SELECT {hash_sql("account_no")} AS kh_key, card.slot AS ax_sub_sequence,
    {hash_sql("card.card_kind", "card.card_last4")} AS ah_checksum, 1 AS ai_current_flag, card.card_kind, card.card_last4
FROM (
    SELECT account_no, unnest(cards) AS card, generate_subscripts(cards, 1) AS place
    FROM {LATEST_ACCOUNTS} WHERE op IS DISTINCT FROM 'D')
WHERE card.slot IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_no, card.slot ORDER BY place DESC) = 1
"""

MERCHANT_FILE_INGEST = f"""
WITH judged AS (
    SELECT DISTINCT record_id, string_split(line, '|') AS f, CASE
        WHEN coalesce(line, '') = '' THEN 'empty' WHEN len(f) <> 6 THEN 'field_count'
        WHEN f[1] = 'merchant_code' THEN 'header' WHEN f[1] = '' THEN 'no_key'
        WHEN length(f[6]) <> 10 OR TRY_CAST(f[6] AS DATE)::VARCHAR IS DISTINCT FROM f[6] THEN 'bad_date' END AS problem
    FROM landed_merchants),
good AS (
    SELECT record_id, f[1] AS merchant_code, nullif(f[2], '') AS name, nullif(f[3], '') AS category,
        nullif(f[4], '') AS status, string_split(nullif(f[5], ''), ',') AS tags, TRY_CAST(f[6] AS DATE) AS changed_on
    FROM judged WHERE problem IS NULL)
SELECT record_id, problem, {hash_or_null_sql("merchant_code")} AS kh_key,
    CASE WHEN problem IS NULL THEN {hash_sql("name", "category", "status", "tags")} END AS ah_checksum,
    merchant_code, name, category, status, tags, changed_on
FROM judged LEFT JOIN good USING (record_id)
"""


def _hub_or_link_from_landing_sql(table: str, datastore: str, key: str) -> str:
    return f"""
    SELECT datastore, kh_key, ai_src_system, NULL AS ah_checksum, NULL AS ai_current_flag, false AS is_new
    FROM {table} WHERE datastore = '{datastore}'
    UNION ALL
    SELECT DISTINCT '{datastore}', {key}, 1, NULL, NULL, true FROM staged s WHERE NOT EXISTS (
        FROM {table} t WHERE t.datastore = '{datastore}' AND t.ai_src_system = 1 AND t.kh_key = s.{key})"""


def _satellite_from_landing_sql(entity: str) -> str:
    target_sql = f"""(
        SELECT kh_key, ah_checksum, ai_current_flag, false AS is_new
        FROM vault_sats WHERE datastore = 'sat_{entity}')"""
    source_sql = f"""(
        SELECT kh_{entity} AS kh_key, {entity}_checksum AS ah_checksum, ai_current_flag, true AS is_new FROM staged
        QUALIFY row_number() OVER (PARTITION BY kh_{entity} {ORDER_BY_LATEST_CHANGE}) = 1)"""
    return f"""
    SELECT 'sat_{entity}', kh_key, NULL, ah_checksum, ai_current_flag, is_new FROM {loaded_satellite_sql(target_sql, source_sql)}"""


TRANSACTIONS_LANDING_TO_VAULT = f"""
WITH staged AS (
    FROM ({STAGE_TRANSACTIONS}) JOIN (SELECT DISTINCT record_id, changed_ts FROM landed_transactions) USING (record_id))
{_hub_or_link_from_landing_sql("vault_hubs", "hub_transaction", "kh_transaction")}
UNION ALL {_hub_or_link_from_landing_sql("vault_links", "lnk_payment", "kh_payment")}
UNION ALL {_satellite_from_landing_sql("transaction")}
UNION ALL {_satellite_from_landing_sql("payment")}
"""

MULTI_SOURCE_HUB_LOAD = f"""
WITH mentions AS (
    SELECT account_no, landed_ts, 'landed_accounts' AS feed FROM landed_accounts
    UNION ALL SELECT account_no, landed_ts, 'landed_transactions' FROM landed_transactions
    UNION ALL SELECT account_no, landed_ts, 'landed_mandates' FROM landed_mandates),
firsts AS (
    SELECT {hash_sql("account_no")} AS kh_key, * FROM mentions WHERE account_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_no ORDER BY landed_ts, feed) = 1)
SELECT kh_key, account_no AS business_key, 1 AS ai_src_system, landed_ts AS first_seen_ts, feed AS first_source,
    NOT EXISTS (FROM landed_accounts a WHERE a.account_no = f.account_no) AS inferred
FROM firsts f
WHERE NOT EXISTS (FROM vault_hubs h WHERE h.datastore = 'hub_account' AND h.ai_src_system = 1 AND h.kh_key = f.kh_key)
"""
