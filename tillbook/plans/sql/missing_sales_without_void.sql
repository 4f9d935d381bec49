-- Gaps between neighbouring sale ids that are stored or were voided with an audit event.
WITH h AS (
  SELECT MAX(id) AS high FROM (SELECT id FROM pos_sales UNION ALL SELECT last_sale_id FROM pos_sale_counters)
), e AS (
  SELECT regexp_replace(action, '^[\t\n\x0B\f\r\p{Z}\x{FEFF}]+|[\t\n\x0B\f\r\p{Z}\x{FEFF}]+$', '', 'g') AS action,
         regexp_replace(entity_id, '^[\t\n\x0B\f\r\p{Z}\x{FEFF}]+|[\t\n\x0B\f\r\p{Z}\x{FEFF}]+$', '', 'g') AS entity_id
  FROM (SELECT action, entity_id FROM pos_audit_logs UNION ALL SELECT action, entity_id FROM pos_audit_backlog)
), known AS (
  SELECT id FROM pos_sales
  UNION SELECT TRY_CAST(entity_id AS BIGINT) FROM e WHERE action = 'DELETE_SALE' AND regexp_full_match(entity_id, '[1-9][0-9]*')
  UNION SELECT high + 1 FROM h
), g AS (
  SELECT COALESCE(lag(id) OVER (ORDER BY id), 0) + 1 AS first_id, id - 1 AS last_id
  FROM known, h WHERE id BETWEEN 1 AND high + 1
)
SELECT first_id, last_id, last_id - first_id + 1 AS missing_count FROM g WHERE last_id >= first_id
