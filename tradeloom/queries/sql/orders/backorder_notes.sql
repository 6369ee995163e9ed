-- uses: sales_order_lines
SELECT message_id, line_ref, 1 AS note_no, client_order_ref,
       'PO Date: ' || coalesce(strftime(po_date, '%Y-%m-%d %H:%M:%S'), '0') || '!' AS note
FROM sales_order_lines
WHERE is_short
UNION ALL
SELECT message_id, line_ref, 2, client_order_ref, 'No PO found for: ' || sku || '!'
FROM sales_order_lines JOIN products USING (product_id)
WHERE is_short AND po_date IS NULL
