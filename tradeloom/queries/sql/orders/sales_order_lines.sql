-- uses: accepted_rows, available_to_promise
SELECT message_id, row_idx AS line_ref, client_order_ref, product_id, quantity, price AS price_unit,
       if(brand = 'Brontavo',
          (SELECT min(record_id) FROM master_records WHERE kind = 'stock_route' AND name = 'Ship from maker'),
          p.route_id) AS route_id,
       coalesce(classification = 'stocked' AND available_qty < trunc(quantity), false) AS is_short,
       CASE WHEN is_short THEN next_purchase_at END AS po_date
FROM accepted_rows JOIN products p USING (product_id) JOIN available_to_promise USING (product_id)
