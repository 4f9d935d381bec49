-- Sales of local October 2025 (history filter 'month' = '2025-10').
SELECT id AS sale_id FROM pos_sales
WHERE strftime(created_at + INTERVAL 7 HOUR, '%Y-%m') = '2025-10'
