"""DuckDB reference queries defining the expected output of the ``marts`` jobs."""

from strongroom.jobs.wallet_sql import (
    ACCOUNT_PARTS,
    ORDER_BY_LATEST_LOAD,
    VERSION_KEYS,
    VERSION_WINDOW,
    latest_current_rows_sql,
)


def _value_as_of_sql(
    column: str, satellite: str, key: str, as_of_condition: str
) -> str:
    """Build a subquery selecting ``column`` from the key's latest version that satisfies ``as_of_condition``."""
    return f"""(SELECT first(s.{column} ORDER BY s.load_ts DESC, s.record_id DESC) FROM vault_sats s
        WHERE s.datastore = '{satellite}' AND s.kh_key = {key} AND {as_of_condition})"""


_SATELLITE_RECORDS = "(SELECT DISTINCT * FROM vault_sats WHERE kh_key IS NOT NULL)"

SATELLITE_VALIDITY_PERIODS = f"""
SELECT record_id, {VERSION_KEYS}, (row_number() OVER w)::INT AS version_no, load_ts AS valid_from,
    lead(load_ts) OVER w AS valid_to
FROM {_SATELLITE_RECORDS} WINDOW w AS {VERSION_WINDOW}
"""

SATELLITES_AS_OF = f"""
WITH ranked AS (
    SELECT *, row_number() OVER w - 1 AS later_versions,
        ah_checksum IS DISTINCT FROM first_value(ah_checksum) OVER w AS changed_since
    FROM {_SATELLITE_RECORDS} WINDOW w AS (PARTITION BY {VERSION_KEYS} {ORDER_BY_LATEST_LOAD}))
SELECT record_id, {VERSION_KEYS}, load_ts, ah_checksum, later_versions, changed_since
FROM ranked WHERE load_ts <= '2025-02-01' QUALIFY row_number() OVER (PARTITION BY {VERSION_KEYS} {ORDER_BY_LATEST_LOAD}) = 1
"""

_PIT_RECORD_ID_COLUMNS = ", ".join(
    _value_as_of_sql(
        "record_id",
        f"sat_account_{part}",
        "a.kh_key",
        "s.load_ts::DATE <= snapshot_date",
    )
    + f" AS {part}_record_id"
    for part in ACCOUNT_PARTS
)
ACCOUNT_POINT_IN_TIME_TABLE = f"""
WITH sundays AS (SELECT DISTINCT date_trunc('week', load_ts)::DATE + 6 AS snapshot_date FROM vault_sats),
accounts AS (
    SELECT kh_key, min(load_ts)::DATE AS since FROM vault_hubs
    WHERE datastore = 'hub_account' AND kh_key IS NOT NULL GROUP BY kh_key)
SELECT kh_key, snapshot_date, {_PIT_RECORD_ID_COLUMNS} FROM accounts a JOIN sundays ON snapshot_date >= since
"""

ACCOUNT_CURRENT_DIMENSION = f"""
WITH accounts AS (
    SELECT kh_key, first(business_key ORDER BY load_ts, record_id) AS account_no FROM vault_hubs
    WHERE datastore = 'hub_account' AND kh_key IS NOT NULL GROUP BY kh_key)
SELECT a.kh_key, account_no, f.balance, f.credit_limit, l.province, l.city, o.status, o.tier, p.name, p.email,
    (SELECT count(DISTINCT c.ax_sub_sequence) FROM vault_sats c
     WHERE c.datastore = 'sat_account_card' AND c.ai_current_flag = 1 AND c.kh_key = a.kh_key) AS card_count
FROM accounts a
LEFT JOIN {latest_current_rows_sql("sat_account_financial")} f ON f.kh_key = a.kh_key
LEFT JOIN {latest_current_rows_sql("sat_account_location")} l ON l.kh_key = a.kh_key
LEFT JOIN {latest_current_rows_sql("sat_account_operational")} o ON o.kh_key = a.kh_key
LEFT JOIN {latest_current_rows_sql("sat_account_personal")} p ON p.kh_key = a.kh_key
"""

_AS_OF_ATTRIBUTE_COLUMNS = ", ".join(
    _value_as_of_sql(
        column, f"sat_account_{part}", "d.kh_key", "s.load_ts::DATE <= valid_from"
    )
    + f" AS {column}"
    for part, column in zip(ACCOUNT_PARTS, ["balance", "city", "status", "email"])
)
ACCOUNT_HISTORY_DIMENSION = f"""
WITH days AS (
    SELECT DISTINCT kh_key, load_ts::DATE AS valid_from FROM vault_sats
    WHERE kh_key IS NOT NULL AND datastore IN {tuple("sat_account_" + part for part in ACCOUNT_PARTS)}),
changes AS (
    FROM (SELECT kh_key, valid_from, {_AS_OF_ATTRIBUTE_COLUMNS} FROM days d)
    QUALIFY (balance, city, status, email) IS DISTINCT FROM
        lag((balance, city, status, email)) OVER (PARTITION BY kh_key ORDER BY valid_from))
SELECT kh_key, valid_from, lead(valid_from) OVER (PARTITION BY kh_key ORDER BY valid_from) AS valid_to,
    balance, city, status, email
FROM changes
"""

DRIVING_KEY_EFFECTIVITY = """
WITH firsts AS (
    FROM vault_links
    WHERE datastore = 'lnk_payment' AND ai_src_system = 1 AND kh_key IS NOT NULL AND kh_transaction IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY kh_transaction, kh_key ORDER BY load_ts, record_id) = 1)
SELECT kh_transaction, kh_key, kh_provider, load_ts AS effective_from,
    lead(load_ts) OVER (PARTITION BY kh_transaction ORDER BY load_ts, record_id) AS effective_to,
    (effective_to IS NULL)::INT AS ai_current_flag
FROM firsts
"""

PAYMENT_FACT = f"""
WITH links AS (
    FROM vault_links WHERE datastore = 'lnk_payment' AND kh_transaction IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY kh_transaction {ORDER_BY_LATEST_LOAD}) = 1)
SELECT kh_transaction, kh_account, kh_merchant, t.status, t.txn_ts, p.amount, p.fee,
    {_value_as_of_sql("province", "sat_account_location", "kh_account", "s.load_ts <= t.txn_ts")} AS account_province,
    {_value_as_of_sql("category", "sat_merchant", "kh_merchant", "s.load_ts <= t.txn_ts")} AS merchant_category
FROM links l
LEFT JOIN {latest_current_rows_sql("sat_transaction")} t ON t.kh_key = l.kh_transaction
LEFT JOIN {latest_current_rows_sql("sat_payment")} p ON p.kh_key = l.kh_key
"""

ACCOUNT_MERCHANT_BRIDGE = """
SELECT kh_account, kh_merchant, count(DISTINCT kh_transaction) FILTER (datastore = 'lnk_payment') AS transactions,
    min(load_ts) AS first_load_ts, max(load_ts) AS last_load_ts,
    bool_or(datastore = 'lnk_mandate' AND EXISTS (
        FROM vault_sats s WHERE s.datastore = 'sat_mandate' AND s.ai_current_flag = 1 AND s.kh_key = l.kh_key
    )) AS active_mandate
FROM vault_links l
WHERE datastore IN ('lnk_payment', 'lnk_mandate') AND kh_account IS NOT NULL AND kh_merchant IS NOT NULL
GROUP BY kh_account, kh_merchant
"""
