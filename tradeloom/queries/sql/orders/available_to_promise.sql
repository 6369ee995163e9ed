-- uses: warehouses
SELECT product_id,
       (SELECT coalesce(sum(greatest(potential_qty, 0)), 0) FROM warehouse_stock s JOIN warehouses USING (warehouse_id)
        WHERE for_orders AND s.product_id = p.product_id)::DECIMAL(28,3) AS available_qty,
       list_min(list_transform(purchases, lambda purchase: purchase.due)) AS next_purchase_at
FROM products p
