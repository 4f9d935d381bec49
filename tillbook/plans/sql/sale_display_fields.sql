-- Rupiah total, local time text, method and status labels per sale.
SELECT id AS sale_id, 'Rp' || chr(160) || replace(format('{:,}', total), ',', '.') AS total_text,
       strftime(created_at + INTERVAL 7 HOUR, '%-d/%-m/%Y, %H.%M.%S') AS local_time_text,
       upper(COALESCE(payment_method, 'tunai')) AS method_label,
       CASE WHEN is_finalized THEN 'Selesai' ELSE 'Draft' END AS status_label
FROM pos_sales
