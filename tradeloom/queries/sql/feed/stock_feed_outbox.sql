-- uses: publish_stock_feed
WITH lines AS (
    SELECT store, position, array_to_string(list_transform(
               [product_id::VARCHAR, potential_qty::VARCHAR, default_code, region,
                replace(strftime(date_added, '%Y-%m-%d %H:%M:%S.%f'), '.000000', ''), colour],
               lambda cell: CASE WHEN regexp_matches(cell, '[,"\r\n]') THEN '"' || replace(cell, '"', '""') || '"'
                                 ELSE coalesce(cell, '') END
           ), ',') AS line
    FROM publish_stock_feed
    UNION ALL
    SELECT DISTINCT store, 0, 'product_id,potential_qty,default_code,region,date_added,colour' FROM publish_stock_feed
), bodies AS (
    SELECT store, string_agg(line || chr(13) || chr(10), '' ORDER BY position) AS body FROM lines GROUP BY store
)
SELECT store, backend_id,
       (SELECT min(record_id) FROM master_records r
        WHERE r.kind = 'message_route' AND r.name = s.feed AND r.backend_id = s.backend_id) AS route_id,
       row_number() OVER (PARTITION BY backend_id ORDER BY store) AS sequence_no,
       'in' AS direction, 'STOCK' AS type, 'pending' AS state, body
FROM bodies JOIN storefronts s USING (store)
