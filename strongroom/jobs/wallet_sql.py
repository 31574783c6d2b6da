"""Shared fragments for the reference SQL that defines the jobs' expected results.

The reference SQL implements the rules as directly as possible, without regard for scale, and deliberately shares
no code with the Spark implementation it is compared against.
"""

PAYLOADS = {
    "sat_merchant": ["name", "category", "status", "tags"],
    "sat_provider": ["name", "category", "status"],
    "sat_account_financial": ["balance", "credit_limit"],
    "sat_account_location": ["province", "city", "postal_code"],
    "sat_account_operational": ["status", "tier"],
    "sat_account_personal": ["name", "birth_date", "email"],
    "sat_payment": ["amount", "fee"],
    "sat_transaction": ["status", "txn_ts", "memo"],
    "sat_account_card": ["card_kind", "card_last4"],
    "sat_mandate": ["cadence", "amount"],
}
ACCOUNT_PARTS = ["financial", "location", "operational", "personal"]

VERSION_KEYS = "datastore, kh_key, ax_sub_sequence"
VERSION_WINDOW = f"(PARTITION BY {VERSION_KEYS} ORDER BY load_ts, record_id)"
ORDER_BY_LATEST_LOAD = "ORDER BY load_ts DESC, record_id DESC"
ORDER_BY_LATEST_CHANGE = "ORDER BY changed_ts DESC NULLS LAST, record_id DESC"

# Join condition between a staged satellite row (s) and a current target row (t).
CURRENT_MATCH_CONDITION = """(t.ai_current_flag = 1 AND s.datastore = t.datastore AND s.kh_key = t.kh_key
    AND (s.datastore <> 'sat_account_card' OR s.ax_sub_sequence = t.ax_sub_sequence))"""

LATEST_ACCOUNTS = f"""(SELECT * FROM landed_accounts WHERE account_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_no {ORDER_BY_LATEST_CHANGE}) = 1)"""

_STRING_CASTS = {
    "txn_ts": "strftime(txn_ts, '%Y-%m-%d %H:%M:%S')",
    "tags": "array_to_string(tags, ',')",
}


def hash_sql(*exprs: str, function: str = "md5") -> str:
    string_exprs = [
        _STRING_CASTS.get(expr, f"CAST({expr} AS VARCHAR)") for expr in exprs
    ]
    return (
        f"{function}("
        + " || ".join(
            f"coalesce(length({expr}) || ':' || {expr}, '~')" for expr in string_exprs
        )
        + ")"
    )


def hash_or_null_sql(expr: str, function: str = "md5") -> str:
    return f"CASE WHEN {expr} IS NOT NULL THEN {hash_sql(expr, function=function)} END"


def datastore_rows_sql(table: str, datastore: str) -> str:
    return f"(SELECT * FROM {table} WHERE datastore = '{datastore}')"


def latest_current_rows_sql(satellite: str) -> str:
    """Return SQL for the latest current row per hash key."""
    return f"""(SELECT * FROM vault_sats WHERE datastore = '{satellite}' AND ai_current_flag = 1 AND kh_key IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY kh_key {ORDER_BY_LATEST_LOAD}) = 1)"""


def loaded_hub_or_link_sql(family: str, datastore: str) -> str:
    """Return SQL for a hub's or link's rows after a load for source system 1."""
    target = datastore_rows_sql(f"vault_{family}", datastore)
    return f"""({target} UNION ALL SELECT * FROM {datastore_rows_sql(f"staged_{family}", datastore)} s
        WHERE NOT EXISTS (SELECT 1 FROM {target} t WHERE t.kh_key = s.kh_key AND t.ai_src_system = 1))"""


def loaded_satellite_sql(
    target: str, source: str, same_slot: str = "true", expires: str = "false"
) -> str:
    """Return SQL for a satellite's rows after an SCD Type 2 merge. A rejected load leaves the rows unchanged."""
    match_condition = f"t.ai_current_flag = 1 AND s.kh_key = t.kh_key AND {same_slot}"
    return f"""(
        WITH old AS MATERIALIZED (SELECT * FROM {target}),
        batch AS MATERIALIZED (SELECT * FROM {source}),
        judged AS MATERIALIZED (
            SELECT t.*,
                (SELECT count(*) FROM batch s WHERE {match_condition}) AS matches,
                (SELECT count(*) FROM batch s WHERE {match_condition} AND s.ah_checksum <> t.ah_checksum) AS differences
            FROM old t),
        refusals AS (SELECT 1 FROM judged WHERE matches > 1 AND differences > 0)
        SELECT * FROM old WHERE EXISTS (FROM refusals)
        UNION ALL BY NAME
        SELECT * EXCLUDE (matches, differences) REPLACE (
            CASE WHEN differences > 0 OR (ai_current_flag = 1 AND matches = 0 AND {expires}) THEN 0
            ELSE ai_current_flag END AS ai_current_flag)
        FROM judged WHERE NOT EXISTS (FROM refusals)
        UNION ALL BY NAME
        SELECT s.* FROM batch s LEFT JOIN old t ON {match_condition}
        WHERE (t.kh_key IS NULL OR s.ah_checksum <> t.ah_checksum) AND NOT EXISTS (FROM refusals))"""


def loaded_datastore_sql(satellite: str, **conditions: str) -> str:
    """Return SQL for a vault satellite after its staged rows are loaded."""
    return loaded_satellite_sql(
        datastore_rows_sql("vault_sats", satellite),
        datastore_rows_sql("staged_sats", satellite),
        **conditions,
    )
