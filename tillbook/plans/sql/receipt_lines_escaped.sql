-- Sale lines with names HTML-escaped once.
SELECT id AS line_id, sale_id,
       replace(replace(replace(replace(replace(COALESCE(name, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'),
               '"', '&quot;'), '''', '&#39;') AS name_html,
       qty, price, subtotal
FROM pos_sale_items
