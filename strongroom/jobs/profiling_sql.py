"""DuckDB reference queries for the ``profiling`` jobs that have exact expected output."""

from strongroom.jobs.wallet_sql import PAYLOADS, VERSION_WINDOW

SOURCE_SYSTEM_OVERLAP = """
WITH systems AS (
    SELECT datastore, ai_src_system AS system, list(DISTINCT kh_key) AS keys FROM vault_hubs
    WHERE kh_key IS NOT NULL AND ai_src_system IS NOT NULL GROUP BY ALL)
SELECT datastore, a.system AS system_a, b.system AS system_b, len(a.keys) AS keys_a, len(b.keys) AS keys_b,
    len(list_intersect(a.keys, b.keys)) AS shared_keys, shared_keys / list_unique(a.keys || b.keys) AS overlap
FROM systems a JOIN systems b USING (datastore) WHERE a.system < b.system
"""


def _attribute_changes_sql(satellite: str, column: str) -> str:
    changed_count_expr = " + ".join(
        f"(new.{name} IS DISTINCT FROM old.{name})::INT" for name in PAYLOADS[satellite]
    )
    change_condition = f"new.{column} IS DISTINCT FROM old.{column}"
    return f"""
    SELECT '{satellite}' AS datastore, '{column}' AS column_name, count(*) AS transitions,
        count(*) FILTER ({change_condition}) AS changes, count(*) FILTER ({change_condition} AND {changed_count_expr} = 1) AS sole_changes
    FROM versions new JOIN versions old ON old.record_id = new.predecessor WHERE new.datastore = '{satellite}'"""


ATTRIBUTE_CHANGE_RATES = f"""
WITH versions AS MATERIALIZED (
    SELECT *, lag(record_id) OVER {VERSION_WINDOW} AS predecessor
    FROM (SELECT DISTINCT * FROM vault_sats WHERE kh_key IS NOT NULL))
SELECT *, changes / nullif(transitions, 0) AS change_rate
FROM ({" UNION ALL ".join(_attribute_changes_sql(satellite, column) for satellite in PAYLOADS for column in PAYLOADS[satellite])})
"""

LOAD_VOLUME_HISTORY = """
WITH loaded AS (
    SELECT 'hub' AS family, datastore, kh_key, load_ts::DATE AS load_date FROM vault_hubs
    UNION ALL SELECT 'link', datastore, kh_key, load_ts::DATE FROM vault_links
    UNION ALL SELECT 'sat', datastore, kh_key, load_ts::DATE FROM vault_sats),
days AS (
    SELECT family, datastore, load_date, count(*) AS rows_loaded,
        count(DISTINCT kh_key) FILTER (load_date = first_date) AS new_keys
    FROM (SELECT *, min(load_date) OVER (PARTITION BY family, datastore, kh_key) AS first_date FROM loaded)
    GROUP BY ALL)
SELECT *, (sum(rows_loaded) OVER w)::BIGINT AS total_rows,
    (load_date - lag(load_date) OVER w)::INT AS days_since_previous
FROM days WINDOW w AS (PARTITION BY family, datastore ORDER BY load_date)
"""
