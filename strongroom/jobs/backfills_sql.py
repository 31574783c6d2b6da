"""DuckDB reference queries that define the expected output of the ``backfills`` jobs."""

from strongroom.jobs.previews_sql import SNAPSHOT_COMPLETENESS_CHECK
from strongroom.jobs.wallet_sql import (
    ACCOUNT_PARTS,
    ORDER_BY_LATEST_CHANGE,
    PAYLOADS,
    hash_sql,
)

_DAILY_CHECKSUMS = " UNION ALL ".join(
    f"""
    SELECT 'sat_account_{part}' AS datastore, {hash_sql("account_no")} AS kh_key, load_date, record_id,
        {hash_sql(*PAYLOADS["sat_account_" + part])} AS ah_checksum FROM daily"""
    for part in ACCOUNT_PARTS
)
SATELLITE_BACKFILL = f"""
WITH daily AS (
    SELECT *, landed_ts::DATE AS load_date FROM landed_accounts WHERE account_no IS NOT NULL AND op IS DISTINCT FROM 'D'
    QUALIFY row_number() OVER (PARTITION BY account_no, landed_ts::DATE {ORDER_BY_LATEST_CHANGE}) = 1),
versions AS (
    FROM ({_DAILY_CHECKSUMS})
    QUALIFY ah_checksum IS DISTINCT FROM lag(ah_checksum) OVER (PARTITION BY datastore, kh_key ORDER BY load_date))
SELECT *, (load_date = max(load_date) OVER (PARTITION BY datastore, kh_key))::INT AS ai_current_flag FROM versions
"""

MANDATE_SNAPSHOTS = f"""
SELECT {hash_sql("account_no", "merchant_code")} AS kh_key, snapshot_date, {hash_sql("cadence", "amount")} AS ah_checksum,
    1 AS ai_current_flag, cadence, amount
FROM landed_mandates WHERE account_no IS NOT NULL AND merchant_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY snapshot_date, account_no, merchant_code ORDER BY record_id DESC) = 1
"""

LINK_SATELLITE_BACKFILL = f"""
WITH days AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS n
    FROM (SELECT DISTINCT snapshot_date FROM landed_mandates)),
present AS (
    SELECT *, n - row_number() OVER (PARTITION BY kh_key, ah_checksum ORDER BY n) AS island
    FROM ({MANDATE_SNAPSHOTS}) JOIN days USING (snapshot_date)),
runs AS (
    SELECT kh_key, ah_checksum, cadence, amount, min(snapshot_date) AS from_date, max(n) + 1 AS following
    FROM present GROUP BY kh_key, ah_checksum, cadence, amount, island)
SELECT r.kh_key, from_date, d.snapshot_date AS to_date,
    CASE WHEN p.kh_key IS NOT NULL THEN 'changed' WHEN d.n IS NOT NULL THEN 'absent' END AS end_reason,
    r.ah_checksum, (d.n IS NULL)::INT AS ai_current_flag, r.cadence, r.amount
FROM runs r LEFT JOIN days d ON d.n = r.following LEFT JOIN present p ON p.kh_key = r.kh_key AND p.n = r.following
"""

COMPLETE_SNAPSHOT_BACKFILL = f"""
WITH complete AS (
    FROM landed_mandates
    WHERE snapshot_date NOT IN (SELECT snapshot_date FROM ({SNAPSHOT_COMPLETENESS_CHECK}) WHERE suspect))
SELECT * FROM ({LINK_SATELLITE_BACKFILL.replace("landed_mandates", "complete")})
"""

LATE_ROW_HISTORY_REPAIR = """
WITH used AS (
    SELECT DISTINCT record_id, account_no, changed_ts, status, tier, landed_ts > changed_ts + INTERVAL 24 HOUR AS late
    FROM landed_accounts WHERE account_no IS NOT NULL AND changed_ts IS NOT NULL AND op IS DISTINCT FROM 'D'),
versions AS (
    FROM used WINDOW w AS (PARTITION BY account_no ORDER BY changed_ts, record_id)
    QUALIFY row_number() OVER w = 1
        OR status IS DISTINCT FROM lag(status) OVER w OR tier IS DISTINCT FROM lag(tier) OVER w)
SELECT record_id, account_no, changed_ts AS valid_from,
    lead(changed_ts) OVER (PARTITION BY account_no ORDER BY changed_ts, record_id) AS valid_to,
    (valid_to IS NULL)::INT AS ai_current_flag, status, tier, late
FROM versions
"""

STATUS_TRACKING_SATELLITE = f"""
WITH used AS (
    SELECT DISTINCT record_id, account_no, changed_ts, op IS NOT DISTINCT FROM 'D' AS deleted
    FROM landed_accounts WHERE account_no IS NOT NULL),
turns AS (
    SELECT *, row_number() OVER w AS place FROM used
    WINDOW w AS (PARTITION BY account_no ORDER BY changed_ts NULLS FIRST, record_id)
    QUALIFY deleted IS DISTINCT FROM lag(deleted) OVER w)
SELECT record_id, {hash_sql("account_no")} AS kh_key, changed_ts,
    CASE WHEN deleted THEN 'deleted' WHEN place = min(place) OVER (PARTITION BY account_no, deleted) THEN 'created'
        ELSE 'restored' END AS event,
    (place = max(place) OVER (PARTITION BY account_no))::INT AS ai_current_flag
FROM turns
"""
