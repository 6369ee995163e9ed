-- uses: sales_order_lines
WITH line_facts AS (
    SELECT message_id, client_order_ref, max(po_date) AS last_po_date, arg_max(product_id, line_ref) AS last_product_id
    FROM sales_order_lines
    GROUP BY ALL
), started AS (
    SELECT message_id, client_order_ref, carrier_ref,
           CASE WHEN p.brand = 'Brontavo' THEN if(p.classification = 'manufactured', 10, 5)
                ELSE MAP {'NEXT': 1, 'INST': 11, 'ECON': 7}[carrier_ref] END AS lead_days,
           greatest(received_at + to_days((received_at::TIME > TIME '16:30:00')::INT), last_po_date) AS start_at,
           requested_at
    FROM accepted_orders JOIN line_facts USING (message_id, client_order_ref)
    JOIN products p ON p.product_id = last_product_id
)
SELECT * EXCLUDE (requested_at),
       greatest(
           list_filter(list_transform(range(1, 30), lambda n: start_at + to_days(n::INT)),
               lambda d: isodow(d) <= 5)[lead_days],
           requested_at
       ) AS promised_at
FROM started
