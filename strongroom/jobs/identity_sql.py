"""DuckDB reference queries for the jobs in ``identity`` that have exact results."""

from strongroom.jobs.wallet_sql import ORDER_BY_LATEST_LOAD, latest_current_rows_sql

SAME_AS_CLUSTERS = """
WITH RECURSIVE edges AS (
    SELECT kh_account AS one, kh_master AS other FROM vault_links WHERE datastore = 'lnk_same_account'
    UNION ALL SELECT kh_master, kh_account FROM vault_links WHERE datastore = 'lnk_same_account'),
accounts AS (
    SELECT DISTINCT kh_key
    FROM (SELECT kh_key FROM vault_hubs WHERE datastore = 'hub_account' UNION ALL SELECT one FROM edges)
    WHERE kh_key IS NOT NULL),
reach AS (
    SELECT kh_key AS kh_account, kh_key AS reached FROM accounts
    UNION SELECT kh_account, other FROM reach JOIN edges ON one = reached WHERE other IS NOT NULL)
SELECT kh_account, min(reached) AS cluster_key, count(*) AS cluster_size FROM reach GROUP BY kh_account
"""

SAME_AS_FINAL_MASTER = f"""
WITH RECURSIVE direct AS (
    SELECT kh_account, first(kh_master {ORDER_BY_LATEST_LOAD}) AS direct_master FROM vault_links
    WHERE datastore = 'lnk_same_account' AND kh_account <> kh_master GROUP BY kh_account),
walks AS (
    SELECT kh_account, direct_master AS reached, [kh_account] AS passed FROM direct
    UNION ALL
    SELECT w.kh_account, d.direct_master, list_append(passed, reached)
    FROM walks w JOIN direct d ON d.kh_account = reached WHERE NOT list_contains(passed, reached))
SELECT kh_account, direct_master, reached AS final_master, len(passed)::INT AS hops, reached IS NULL AS cyclic
FROM direct LEFT JOIN (FROM walks WHERE reached NOT IN (SELECT kh_account FROM direct)) USING (kh_account)
"""

_LATEST_NON_NULL_COLUMNS = ", ".join(
    f"first({name} {ORDER_BY_LATEST_LOAD}) FILTER ({name} IS NOT NULL) AS {name}"
    for name in ("name", "birth_date", "email")
)
GOLDEN_ACCOUNT_RECORD = f"""
WITH clusters AS ({SAME_AS_CLUSTERS}),
people AS (
    SELECT cluster_key, {_LATEST_NON_NULL_COLUMNS} FROM clusters JOIN vault_sats ON kh_key = kh_account
    WHERE datastore = 'sat_account_personal' AND ai_current_flag = 1 GROUP BY cluster_key),
totals AS (
    SELECT cluster_key, count(*) AS accounts, sum(balance) AS total_balance
    FROM clusters LEFT JOIN {latest_current_rows_sql("sat_account_financial")} ON kh_key = kh_account GROUP BY cluster_key)
SELECT cluster_key, accounts, name, birth_date, email, total_balance FROM totals LEFT JOIN people USING (cluster_key)
"""

MERCHANT_HIERARCHY_BRIDGE = """
WITH RECURSIVE steps AS (
    SELECT DISTINCT kh_merchant, kh_owner FROM vault_links
    WHERE datastore = 'lnk_merchant_owner' AND kh_merchant <> kh_owner),
paths AS (
    SELECT kh_merchant, kh_owner AS kh_ancestor, [kh_merchant, kh_owner] AS passed FROM steps
    UNION ALL
    SELECT p.kh_merchant, kh_owner, list_append(passed, kh_owner)
    FROM paths p JOIN steps s ON s.kh_merchant = kh_ancestor WHERE NOT list_contains(passed, kh_owner))
SELECT kh_merchant, kh_ancestor, min(len(passed) - 1)::INT AS depth,
    kh_ancestor NOT IN (SELECT kh_merchant FROM steps) AS is_top
FROM paths GROUP BY kh_merchant, kh_ancestor
"""

# DuckDB's levenshtein operates on bytes, so first map each pair's characters to single-byte characters.
SAME_AS_CANDIDATES = f"""
WITH people AS (
    SELECT kh_key, birth_date, regexp_extract_all(trim(lower(name), ' '), '(?s).') AS letters
    FROM {latest_current_rows_sql("sat_account_personal")} WHERE trim(name, ' ') <> ''),
pairs AS (
    SELECT a.kh_key AS kh_account_a, b.kh_key AS kh_account_b, a.letters AS a_letters, b.letters AS b_letters,
        list_sort(list_distinct(a.letters || b.letters)) AS alphabet
    FROM people a JOIN people b ON a.birth_date = b.birth_date AND a.kh_key < b.kh_key),
measured AS (
    SELECT kh_account_a, kh_account_b, levenshtein(
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN a_letters], ''),
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN b_letters], ''))::INT AS distance
    FROM pairs)
SELECT *, EXISTS (
    FROM vault_links WHERE datastore = 'lnk_same_account' AND (
        (kh_account = kh_account_a AND kh_master = kh_account_b)
        OR (kh_account = kh_account_b AND kh_master = kh_account_a))) AS already_linked
FROM measured WHERE distance <= 2
"""
