-- The export summary block for local October 2025.
WITH s AS (SELECT * FROM pos_sales WHERE strftime(created_at + INTERVAL 7 HOUR, '%Y-%m') = '2025-10'),
a AS (
  SELECT CAST(COUNT(*) AS BIGINT) AS c, CAST(COALESCE(SUM(total), 0) AS BIGINT) AS t,
         CAST(COALESCE(SUM(payment), 0) AS BIGINT) AS p, CAST(COALESCE(SUM(change_amount), 0) AS BIGINT) AS ch,
         CAST(COALESCE(SUM(total) FILTER (WHERE payment_method = 'tunai'), 0) AS BIGINT) AS cash,
         CAST(COALESCE(SUM(total) FILTER (WHERE payment_method = 'qris'), 0) AS BIGINT) AS qris
  FROM s
)
SELECT CAST(position AS INTEGER) AS position, 'Per Bulan (2025-10)' AS filter_label, label, value FROM (
  SELECT 1 AS position, 'Jumlah Transaksi' AS label, c AS value FROM a
  UNION ALL SELECT 2, 'Total Penjualan', t FROM a
  UNION ALL SELECT 3, 'Total Pembayaran', p FROM a
  UNION ALL SELECT 4, 'Total Kembalian', ch FROM a
  UNION ALL SELECT 5, 'Total Tunai', cash FROM a
  UNION ALL SELECT 6, 'Total QRIS', qris FROM a
) x
