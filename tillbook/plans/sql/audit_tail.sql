-- The 200 highest-id audit events, as stored.
WITH d AS (SELECT DISTINCT * FROM pos_audit_logs)
SELECT CAST(row_number() OVER (ORDER BY id DESC) AS INTEGER) AS position, id, user_id, username, role,
       action, entity, entity_id, details, created_at
FROM d QUALIFY position <= 200
