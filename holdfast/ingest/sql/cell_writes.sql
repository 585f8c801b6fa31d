-- Every value ever written to a bronze cell: the stored one as step 0, then those of accepted files in load order.
SELECT table_name, record_key, column_name, value, 0 AS step, NULL::BIGINT AS file_id, written_at
FROM (
    SELECT 'crm_accounts' AS table_name, account_id AS record_key, ingested_at AS written_at,
           COLUMNS(* EXCLUDE (ingested_at))::VARCHAR FROM crm_accounts
    UNION ALL BY NAME SELECT 'crm_contracts' AS table_name, contract_id AS record_key, ingested_at AS written_at,
           COLUMNS(* EXCLUDE (ingested_at))::VARCHAR FROM crm_contracts
    UNION ALL BY NAME SELECT 'user_activity_events' AS table_name, event_id AS record_key, ingested_at AS written_at,
           COLUMNS(* EXCLUDE (ingested_at))::VARCHAR FROM user_activity_events
    UNION ALL BY NAME SELECT 'support_tickets' AS table_name, ticket_id AS record_key, ingested_at AS written_at,
           COLUMNS(* EXCLUDE (ingested_at))::VARCHAR FROM support_tickets
) UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, record_key, written_at))))
UNION ALL
SELECT table_name, record_key, column_name, value, dense_rank() OVER (ORDER BY delivered_at, file_id), file_id,
       delivered_at
FROM record_values
WHERE supplied AND file_id IN (SELECT file_id FROM validate_exports WHERE accepted)
