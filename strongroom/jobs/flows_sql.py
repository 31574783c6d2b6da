"""DuckDB reference queries for the jobs in ``flows``. Assumes the load specs use ``kh_key`` as the join key."""

_SPEC_FIELDS = """project, src_dataset_nm, src_datastore_nm, src_datastore_hashkey_nm,
    tgt_dataset_nm, tgt_datastore_nm, tgt_datastore_hashkey_nm, table_type"""


def _schemas_sql(layer: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{layer}_{entity_type}' AS dataset, list_sort(list(column_name)) AS names FROM (DESCRIBE {layer}_{entity_type})"
        for entity_type in ("hubs", "links", "sats")
    )


def _rows(layer: str) -> str:
    return " UNION ALL BY NAME ".join(
        f"SELECT '{layer}_{entity_type}' AS dataset, * FROM {layer}_{entity_type}"
        for entity_type in ("hubs", "links", "sats")
    )


def _run(input_cte: str, output_cte: str) -> str:
    """Build the CTEs for one run: the resulting rows with inserted and closed flags, and the refused loads."""
    match_condition = """s.spec_id = t.spec_id AND s.kh_key = t.kh_key
        AND CASE WHEN t.rule LIKE 'sat%' THEN t.ai_current_flag = 1 ELSE t.ai_src_system = t.system END
        AND (t.rule <> 'sat_subseq' OR s.ax_sub_sequence = t.ax_sub_sequence)"""
    return f"""
    {output_cte}_judged AS MATERIALIZED (
        SELECT t.*,
            (SELECT count(*) FROM batch s WHERE {match_condition}) AS matches,
            (SELECT count(*) FROM batch s WHERE {match_condition} AND s.ah_checksum <> t.ah_checksum) AS differences
        FROM {input_cte} t),
    {output_cte}_refused AS (SELECT DISTINCT spec_id FROM {output_cte}_judged WHERE matches > 1 AND differences > 0),
    {output_cte} AS MATERIALIZED (
        SELECT * REPLACE (CASE WHEN closed THEN 0 ELSE ai_current_flag END AS ai_current_flag) FROM (
            SELECT * EXCLUDE (matches, differences) REPLACE (false AS inserted,
                spec_id NOT IN (FROM {output_cte}_refused)
                AND (differences > 0 OR (rule = 'sat_lnk' AND ai_current_flag = 1 AND matches = 0)) AS closed)
            FROM {output_cte}_judged)
        UNION ALL
        SELECT s.* REPLACE (true AS inserted) FROM batch s LEFT JOIN {input_cte} t ON {match_condition}
        WHERE (t.kh_key IS NULL OR s.ah_checksum <> t.ah_checksum) AND s.spec_id NOT IN (FROM {output_cte}_refused))"""


def _run_report_sql(run_cte: str) -> str:
    return f"""(
    SELECT spec_id, tgt_datastore_nm,
        CASE WHEN spec_id IN (FROM {run_cte}_refused) THEN 'refused' ELSE 'loaded' END AS outcome,
        count(*) FILTER (r.inserted) AS inserted, count(*) FILTER (r.closed) AS closed,
        count(*) FILTER (r.inserted OR r.closed) AS modified, count(record_id) AS rows_after,
        count(DISTINCT kh_key) AS distinct_keys, count(record_id) - count(kh_key) AS null_key_rows,
        CASE WHEN valid.rule LIKE 'sat%' THEN count(*) FILTER (ai_current_flag = 1) END AS current_after
    FROM valid LEFT JOIN {run_cte} r USING (spec_id) GROUP BY spec_id, tgt_datastore_nm, valid.rule)"""


_SPEC_VALIDATION_CTE = f"""
checked AS (
    SELECT specs.*, lower(table_type) AS rule, CASE
        WHEN list_bool_or([coalesce(field, '') = '' FOR field IN [{_SPEC_FIELDS}]]) THEN 'missing_field'
        WHEN rule NOT IN ('hub', 'lnk', 'same_as_lnk', 'sat', 'sat_subseq', 'sat_lnk') THEN 'unknown_type'
        WHEN rule NOT LIKE 'sat%' AND tgt_partition_id IS NULL THEN 'missing_system'
        WHEN s.names IS NULL OR t.names IS NULL THEN 'unknown_table'
        WHEN NOT list_contains(s.names, src_datastore_hashkey_nm)
            OR NOT list_contains(t.names, tgt_datastore_hashkey_nm) THEN 'unknown_key'
        WHEN s.names <> t.names OR NOT list_contains(t.names, if(rule LIKE 'sat%', 'ah_checksum', 'ai_src_system'))
            THEN 'column_mismatch'
        WHEN spec_id > min(spec_id) OVER (PARTITION BY tgt_dataset_nm, tgt_datastore_nm)
            THEN 'repeated_target' END AS problem
    FROM load_specs specs
    LEFT JOIN ({_schemas_sql("staged")}) s ON s.dataset = src_dataset_nm
    LEFT JOIN ({_schemas_sql("vault")}) t ON t.dataset = tgt_dataset_nm)"""

_ROW_COLUMNS = """spec_id, rule, tgt_partition_id AS system, record_id, kh_key, load_ts, ai_src_system, business_key,
    kh_transaction, kh_account, kh_merchant, kh_provider, ax_sub_sequence, ah_checksum, ai_current_flag,
    false AS inserted, false AS closed"""

_BASE_CTES = f"""{_SPEC_VALIDATION_CTE},
valid AS (FROM checked WHERE problem IS NULL),
batch AS MATERIALIZED (
    SELECT {_ROW_COLUMNS} FROM valid JOIN ({_rows("staged")}) ON dataset = src_dataset_nm AND datastore = src_datastore_nm),
vault AS MATERIALIZED (
    SELECT {_ROW_COLUMNS} FROM valid JOIN ({_rows("vault")}) ON dataset = tgt_dataset_nm AND datastore = tgt_datastore_nm)"""

_LOAD_CTES = f"WITH {_BASE_CTES}, {_run('vault', 'loaded')}"

LOAD_SPEC_VALIDATION = f"WITH {_SPEC_VALIDATION_CTE} SELECT spec_id, flow, tgt_datastore_nm, problem FROM checked"

HUB_FLOW = f"""{_LOAD_CTES}
SELECT tgt_datastore_nm AS datastore, record_id, kh_key, ai_src_system, load_ts, business_key
FROM valid JOIN loaded USING (spec_id) WHERE flow = 'hub' AND tgt_dataset_nm = 'vault_hubs'
"""

LINK_FLOW = f"""{_LOAD_CTES}
SELECT tgt_datastore_nm AS datastore, record_id, kh_key, ai_src_system, load_ts,
    kh_transaction, kh_account, kh_merchant, kh_provider
FROM valid JOIN loaded USING (spec_id) WHERE flow = 'lnk' AND tgt_dataset_nm = 'vault_links'
"""

SATELLITE_FLOW = f"""{_LOAD_CTES}
SELECT tgt_datastore_nm AS datastore, record_id, kh_key, ah_checksum, ai_current_flag, load_ts
FROM valid JOIN loaded USING (spec_id) WHERE flow = 'sat' AND tgt_dataset_nm = 'vault_sats'
"""

# All metrics for one complete run, for valid specs only.
RUN_FIGURES = f"{_LOAD_CTES} SELECT * FROM {_run_report_sql('loaded')}"

VAULT_LOAD = f"""
SELECT spec_id, specs.tgt_datastore_nm, coalesce(outcome, 'invalid') AS outcome,
    inserted, closed, modified, rows_after, current_after
FROM load_specs specs LEFT JOIN ({RUN_FIGURES}) USING (spec_id)
"""

VAULT_FIRST_LOAD = f"""
WITH {_BASE_CTES}, nothing_yet AS (FROM vault WHERE false), {_run("nothing_yet", "loaded")}
SELECT spec_id, tgt_datastore_nm, rows_after, distinct_keys, null_key_rows, current_after FROM {_run_report_sql("loaded")}
"""

VAULT_RERUN = f"""{_LOAD_CTES}, {_run("loaded", "reloaded")}
SELECT spec_id, tgt_datastore_nm, outcome, inserted, closed, modified, rows_after FROM {_run_report_sql("reloaded")}
"""

SOURCE_SYSTEM_FLOWS = f"""
WITH {_BASE_CTES}, counted AS (
    SELECT spec_id, ai_src_system, kh_key, false AS is_staged, true AS is_stored FROM vault
    UNION ALL
    SELECT spec_id, ai_src_system, kh_key, true, ai_src_system IS NOT NULL AND NOT EXISTS (
        FROM vault t WHERE t.spec_id = s.spec_id AND t.kh_key = s.kh_key AND t.ai_src_system = s.ai_src_system)
    FROM batch s)
SELECT spec_id, tgt_datastore_nm, ai_src_system, count(*) FILTER (is_staged) AS staged,
    count(*) FILTER (is_staged AND is_stored) AS inserted, count(*) FILTER (is_stored) AS rows_after,
    count(DISTINCT kh_key) FILTER (is_stored) AS distinct_keys
FROM valid JOIN counted USING (spec_id) WHERE rule NOT LIKE 'sat%' GROUP BY ALL
"""


def loaded_vault_table_sql(entity_type: str) -> str:
    """Return SQL for a vault table after one complete run. Record ids become ``2n``, or ``2n + 1`` for inserted rows."""
    loaded_rows_sql = f"""(SELECT l.*, src_datastore_nm, tgt_datastore_nm FROM valid JOIN loaded l USING (spec_id)
        WHERE tgt_dataset_nm = 'vault_{entity_type}')"""
    current_flag_sql = (
        ", l.ai_current_flag AS ai_current_flag" if entity_type == "sats" else ""
    )
    return f"""({_LOAD_CTES}
    SELECT * REPLACE (2 * record_id AS record_id) FROM vault_{entity_type}
    WHERE datastore NOT IN (SELECT tgt_datastore_nm FROM {loaded_rows_sql})
    UNION ALL
    SELECT v.* REPLACE (2 * v.record_id AS record_id{current_flag_sql})
    FROM {loaded_rows_sql} l JOIN (SELECT DISTINCT * FROM vault_{entity_type}) v ON v.record_id = l.record_id AND NOT l.inserted
    UNION ALL
    SELECT s.* REPLACE (2 * s.record_id + 1 AS record_id, l.tgt_datastore_nm AS datastore)
    FROM {loaded_rows_sql} l JOIN (SELECT DISTINCT * FROM staged_{entity_type}) s ON s.record_id = l.record_id AND l.inserted)"""


HUB_ONLY_FLOW = """
WITH RECURSIVE runs AS (
    SELECT *, row_number() OVER (PARTITION BY tgt_datastore_nm ORDER BY spec_id) AS turn FROM load_specs
    WHERE flow = 'hub' AND src_dataset_nm = 'staged_hubs' AND tgt_dataset_nm = 'vault_hubs'
        AND src_datastore_hashkey_nm = 'kh_key' AND tgt_datastore_hashkey_nm = 'kh_key'
        AND src_datastore_nm IS NOT NULL AND tgt_datastore_nm IS NOT NULL AND tgt_partition_id IS NOT NULL),
states AS (
    SELECT 0 AS turn, datastore AS hub, kh_key, ai_src_system, 0 AS since FROM (
        SELECT datastore, kh_key, ai_src_system FROM vault_hubs
        -- One blank row per hub keeps the recursion going for an empty one.
        UNION ALL SELECT DISTINCT tgt_datastore_nm, NULL, NULL FROM runs)
    UNION ALL (
        SELECT r.turn, hub, kh_key, ai_src_system, since
        FROM states t JOIN runs r ON r.tgt_datastore_nm = t.hub AND r.turn = t.turn + 1
        UNION ALL
        SELECT r.turn, r.tgt_datastore_nm, s.kh_key, s.ai_src_system, r.turn
        FROM runs r JOIN staged_hubs s ON s.datastore = r.src_datastore_nm
        WHERE r.turn = (SELECT max(turn) + 1 FROM states) AND NOT EXISTS (
            FROM states t
            WHERE t.hub = r.tgt_datastore_nm AND t.kh_key = s.kh_key AND t.ai_src_system = r.tgt_partition_id))),
counted AS (
    SELECT spec_id, count(*) FILTER (since = r.turn) AS modified, count(*) - 1 AS rows_after
    FROM runs r JOIN states t ON t.hub = r.tgt_datastore_nm AND t.turn = r.turn GROUP BY spec_id)
SELECT spec_id, tgt_datastore_nm, if(modified IS NULL, 'invalid', 'loaded') AS outcome, modified, rows_after
FROM load_specs LEFT JOIN counted USING (spec_id) WHERE flow = 'hub'
"""
