"""DuckDB reference queries defining the expected output of the ``previews`` jobs."""

from strongroom.jobs.wallet_sql import CURRENT_MATCH_CONDITION

_CHECKSUM_CHANGED_CONDITION = (
    f"{CURRENT_MATCH_CONDITION} AND s.ah_checksum <> t.ah_checksum"
)
_VERSION_COLUMNS = "datastore, record_id, kh_key, ax_sub_sequence, ah_checksum, load_ts"
_MAIN_SYSTEM_JOIN_CONDITION = (
    "s.datastore = t.datastore AND s.kh_key = t.kh_key AND t.ai_src_system = 1"
)

CURRENT_ROWS = f"SELECT {_VERSION_COLUMNS} FROM vault_sats WHERE ai_current_flag = 1"

NEW_ROWS = " UNION ALL ".join(
    f"""
    SELECT datastore, record_id, kh_key, CASE WHEN kh_key IS NULL THEN 'null_key'
        WHEN EXISTS (FROM vault_{family} t WHERE t.datastore = s.datastore AND t.kh_key = s.kh_key) THEN 'out_of_scope'
        ELSE 'unseen' END AS reason
    FROM staged_{family} s WHERE NOT EXISTS (FROM vault_{family} t WHERE {join_condition})"""
    for family, join_condition in (
        ("hubs", _MAIN_SYSTEM_JOIN_CONDITION),
        ("links", _MAIN_SYSTEM_JOIN_CONDITION),
        ("sats", CURRENT_MATCH_CONDITION),
    )
)

CHANGED_ROWS = f"""
SELECT s.datastore, s.kh_key, s.record_id AS staged_record_id, t.record_id AS current_record_id,
    t.ah_checksum AS old_checksum, s.ah_checksum AS new_checksum
FROM staged_sats s JOIN vault_sats t ON {_CHECKSUM_CHANGED_CONDITION}
"""

SUPERSEDED_ROWS = f"SELECT {_VERSION_COLUMNS} FROM vault_sats t WHERE EXISTS (FROM staged_sats s WHERE {_CHECKSUM_CHANGED_CONDITION})"

ABSENT_ROWS = f"""
SELECT record_id, kh_key, ah_checksum, load_ts, cadence, amount FROM vault_sats t
WHERE datastore = 'sat_mandate' AND ai_current_flag = 1 AND NOT EXISTS (FROM staged_sats s WHERE {CURRENT_MATCH_CONDITION})
"""

AMBIGUOUS_KEYS = f"""
WITH marked AS (
    SELECT s.*, (SELECT count(*) FROM vault_sats t WHERE {CURRENT_MATCH_CONDITION}) AS matches,
        EXISTS (FROM vault_sats t WHERE {_CHECKSUM_CHANGED_CONDITION}) AS differs
    FROM staged_sats s)
SELECT datastore, kh_key, CASE WHEN datastore = 'sat_account_card' THEN ax_sub_sequence END AS ax_sub_sequence,
    count(*) AS staged_rows, count(DISTINCT ah_checksum) AS staged_checksums, max(matches) AS current_rows
FROM marked GROUP BY 1, 2, 3 HAVING count(*) > 1 AND bool_or(differs)
"""

LOAD_METRICS = f"""
WITH marked AS (
    SELECT datastore, 'staged' AS side, (SELECT count(*) FROM vault_sats t WHERE {CURRENT_MATCH_CONDITION}) AS matches,
        (SELECT count(*) FROM vault_sats t WHERE {_CHECKSUM_CHANGED_CONDITION}) AS differences
    FROM staged_sats s
    UNION ALL
    SELECT datastore, if(ai_current_flag = 1, 'current', 'other'), (SELECT count(*) FROM staged_sats s WHERE {CURRENT_MATCH_CONDITION}),
        (SELECT count(*) FROM staged_sats s WHERE {_CHECKSUM_CHANGED_CONDITION})
    FROM vault_sats t)
SELECT datastore,
    count(*) FILTER (side = 'staged' AND matches = 0) AS new_rows,
    coalesce(sum(differences) FILTER (side = 'staged'), 0)::BIGINT AS changed_rows,
    count(*) FILTER (side = 'staged' AND matches > 0 AND differences = 0) AS unchanged_rows,
    count(*) FILTER (side = 'current' AND differences > 0) AS superseded_rows,
    count(*) FILTER (side = 'current' AND matches = 0 AND datastore = 'sat_mandate') AS expired_rows,
    new_rows + changed_rows + superseded_rows + expired_rows AS modified,
    bool_or(side = 'current' AND differences > 0 AND matches > 1) AS would_refuse
FROM marked GROUP BY datastore
"""

SNAPSHOT_COMPLETENESS_CHECK = """
WITH keys AS (
    SELECT DISTINCT snapshot_date, account_no, merchant_code FROM landed_mandates
    WHERE account_no IS NOT NULL AND merchant_code IS NOT NULL),
days AS (
    SELECT snapshot_date AS today, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS earlier
    FROM (SELECT DISTINCT snapshot_date FROM landed_mandates)),
counted AS (
    SELECT today,
        (SELECT count(*) FROM keys WHERE snapshot_date = today) AS key_count,
        (SELECT count(*) FROM keys WHERE snapshot_date = earlier) AS earlier_count,
        (SELECT count(*) FROM keys a JOIN keys b USING (account_no, merchant_code)
         WHERE a.snapshot_date = today AND b.snapshot_date = earlier) AS in_both
    FROM days)
SELECT today AS snapshot_date, key_count, key_count - in_both AS added, earlier_count - in_both AS dropped,
    2 * dropped > earlier_count AS suspect
FROM counted
"""
