"""DuckDB reference queries defining the expected output of the ``streams`` jobs after the full feed is processed."""

from strongroom.jobs.backfills_sql import MANDATE_SNAPSHOTS
from strongroom.jobs.staging_sql import STAGE_TRANSACTIONS
from strongroom.jobs.wallet_sql import hash_sql

STREAM_HUB_LOAD = f"""
WITH mentions AS (
    SELECT 'hub_transaction' AS datastore, transaction_no AS business_key FROM landed_transactions
    UNION SELECT 'hub_account', account_no FROM landed_transactions
    UNION SELECT 'hub_merchant', merchant_code FROM landed_transactions
    UNION SELECT 'hub_provider', provider_code FROM landed_transactions),
keys AS (
    SELECT datastore, {hash_sql("business_key")} AS kh_key, business_key, 1 AS ai_src_system
    FROM mentions WHERE business_key IS NOT NULL)
SELECT * FROM keys ANTI JOIN vault_hubs USING (datastore, kh_key, ai_src_system)
"""

STREAM_LINK_LOAD = f"""
SELECT DISTINCT kh_payment AS kh_key, ai_src_system, kh_transaction, kh_account, kh_merchant, kh_provider
FROM ({STAGE_TRANSACTIONS}) WHERE NOT EXISTS (
    FROM vault_links t WHERE t.datastore = 'lnk_payment' AND t.ai_src_system = 1 AND t.kh_key = kh_payment)
"""

STREAM_SATELLITE_LOAD = f"""
WITH changes AS (
    SELECT DISTINCT record_id, {hash_sql("transaction_no")} AS kh_key,
        {hash_sql("status", "txn_ts", "memo")} AS ah_checksum, changed_ts, status
    FROM landed_transactions WHERE transaction_no IS NOT NULL AND changed_ts IS NOT NULL),
versions AS (
    FROM changes c WHERE NOT EXISTS (
        FROM changes o WHERE o.kh_key = c.kh_key AND o.record_id < c.record_id AND o.changed_ts > c.changed_ts)
    QUALIFY ah_checksum IS DISTINCT FROM lag(ah_checksum) OVER (PARTITION BY kh_key ORDER BY record_id))
SELECT record_id, kh_key, ah_checksum, (record_id = max(record_id) OVER (PARTITION BY kh_key))::INT AS ai_current_flag,
    changed_ts, status
FROM versions
"""

STREAM_LINK_SATELLITE_LOAD = f"""
WITH RECURSIVE initial AS (FROM vault_sats WHERE datastore = 'sat_mandate'),
days AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS turn
    FROM (SELECT DISTINCT snapshot_date FROM landed_mandates)
    WHERE NOT EXISTS (FROM initial WHERE load_ts::DATE > snapshot_date)),
snapshots AS (FROM ({MANDATE_SNAPSHOTS}) JOIN days USING (snapshot_date)),
states AS (
    SELECT * FROM (
        SELECT 0 AS turn, true AS is_row, kh_key, NULL::DATE AS snapshot_date, ah_checksum, ai_current_flag, cadence,
            amount
        FROM initial
        -- A blank row keeps the recursion going while the satellite is empty.
        UNION ALL BY NAME SELECT 0 AS turn, false AS is_row)
    UNION ALL (
        SELECT t.turn + 1, is_row, t.kh_key, t.snapshot_date, t.ah_checksum,
            if(t.ai_current_flag = 1 AND (s.kh_key IS NULL OR s.ah_checksum <> t.ah_checksum), 0, t.ai_current_flag),
            t.cadence, t.amount
        FROM states t LEFT JOIN snapshots s ON s.turn = t.turn + 1 AND s.kh_key = t.kh_key
        WHERE t.turn < (SELECT count(*) FROM days)
        UNION ALL
        SELECT s.turn, true, s.kh_key, s.snapshot_date, s.ah_checksum, 1, s.cadence, s.amount
        FROM snapshots s LEFT JOIN states t ON t.kh_key = s.kh_key AND t.ai_current_flag = 1
        WHERE s.turn = (SELECT max(turn) + 1 FROM states) AND (t.kh_key IS NULL OR s.ah_checksum <> t.ah_checksum)))
SELECT * EXCLUDE (turn, is_row) FROM states WHERE is_row AND turn = (SELECT count(*) FROM days)
"""

STREAM_ARRIVAL_MONITOR = """
SELECT provider_code, date_trunc('hour', changed_ts) AS hour_start, count(*) AS records,
    count(*) FILTER (landed_ts > changed_ts + INTERVAL 24 HOUR) AS late_records,
    count(*) FILTER (transaction_no IS NULL) AS keyless_records, max(landed_ts) AS last_landed_ts
FROM (SELECT DISTINCT * FROM landed_transactions) GROUP BY ALL
"""
