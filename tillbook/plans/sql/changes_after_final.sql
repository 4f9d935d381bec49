-- Amendments and voids logged after the sale's first finalization.
WITH e AS (
  SELECT DISTINCT ON (id) id, user_id, created_at,
         regexp_replace(action, '^[\t\n\x0B\f\r\p{Z}\x{FEFF}]+|[\t\n\x0B\f\r\p{Z}\x{FEFF}]+$', '', 'g') AS action,
         regexp_replace(entity_id, '^[\t\n\x0B\f\r\p{Z}\x{FEFF}]+|[\t\n\x0B\f\r\p{Z}\x{FEFF}]+$', '', 'g') AS entity_id
  FROM (SELECT * FROM pos_audit_logs UNION ALL BY NAME SELECT * FROM pos_audit_backlog)
), v AS (
  SELECT *, TRY_CAST(entity_id AS BIGINT) AS sale_id FROM e WHERE regexp_full_match(entity_id, '[1-9][0-9]*')
), f AS (
  SELECT DISTINCT ON (sale_id) * FROM v WHERE action = 'FINALIZE_SALE' ORDER BY sale_id, created_at, id
)
SELECT v.id AS event_id, v.sale_id, v.action, v.user_id, v.created_at AS changed_at, f.created_at AS finalized_at,
       f.user_id AS finalized_by, v.sale_id IN (SELECT id FROM pos_sales) AS still_present
FROM v JOIN f ON f.sale_id = v.sale_id AND (v.created_at > f.created_at OR v.created_at = f.created_at AND v.id > f.id)
WHERE v.action IN ('UPDATE_SALE', 'DELETE_SALE')
