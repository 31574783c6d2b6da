"""DuckDB reference queries for the jobs in ``cycles``. Each step reads the output of the previous step."""

from strongroom.jobs.audits_sql import CURRENT_FLAG_AUDIT
from strongroom.jobs.flows_sql import loaded_vault_table_sql
from strongroom.jobs.maintenance_sql import CURRENT_FLAG_REPAIR
from strongroom.jobs.marts_sql import ACCOUNT_CURRENT_DIMENSION, PAYMENT_FACT
from strongroom.jobs.wallet_sql import LATEST_ACCOUNTS, hash_sql


def _substitute_tables(query: str, **replacements: str) -> str:
    for old_name, new_name in replacements.items():
        query = query.replace(old_name, new_name)
    return query


def _daily_totals_sql(fact_query: str) -> str:
    return f"""SELECT kh_merchant, txn_ts::DATE AS txn_date, status, count(*) AS transactions,
        sum(amount)::DECIMAL(28, 2) AS amount, sum(fee)::DECIMAL(28, 2) AS fee FROM ({fact_query}) GROUP BY ALL"""


_ERASURE_MASKED_COLUMNS = ", ".join(
    f"if(erased, NULL, {name}) AS {name}"
    for name in ("province", "city", "name", "email")
)

SHARED_VAULT_CYCLE = f"""
WITH hubs AS MATERIALIZED {loaded_vault_table_sql("hubs")}, sats AS MATERIALIZED {loaded_vault_table_sql("sats")},
findings AS ({_substitute_tables(CURRENT_FLAG_AUDIT, vault_sats="sats")}),
repaired AS (
    SELECT DISTINCT s.* REPLACE (r.ai_current_flag AS ai_current_flag)
    FROM sats s JOIN ({_substitute_tables(CURRENT_FLAG_REPAIR, vault_sats="sats")}) r USING (record_id, datastore))
SELECT * REPLACE ({_ERASURE_MASKED_COLUMNS}) FROM (
    SELECT d.*, (SELECT count(*) FROM findings WHERE findings.kh_key = d.kh_key) AS flag_issues,
        d.kh_key IN (SELECT {hash_sql("account_no")} FROM {LATEST_ACCOUNTS} WHERE op = 'D') AS erased
    FROM ({_substitute_tables(ACCOUNT_CURRENT_DIMENSION, vault_hubs="hubs", vault_sats="repaired")}) d)
"""

PAYMENT_MART_REFRESH = f"""
WITH new_links AS MATERIALIZED {loaded_vault_table_sql("links")}, new_sats AS MATERIALIZED {loaded_vault_table_sql("sats")}
SELECT n.*, CASE WHEN o.transactions IS NULL THEN 'new'
    WHEN (n.transactions, n.amount, n.fee) IS DISTINCT FROM (o.transactions, o.amount, o.fee) THEN 'updated'
    ELSE 'same' END AS change
FROM ({_daily_totals_sql(_substitute_tables(PAYMENT_FACT, vault_links="new_links", vault_sats="new_sats"))}) n
LEFT JOIN ({_daily_totals_sql(PAYMENT_FACT)}) o ON n.kh_merchant IS NOT DISTINCT FROM o.kh_merchant
    AND n.txn_date IS NOT DISTINCT FROM o.txn_date AND n.status IS NOT DISTINCT FROM o.status
"""
