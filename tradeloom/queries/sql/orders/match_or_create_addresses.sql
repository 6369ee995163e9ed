-- uses: accepted_orders
WITH matched AS (
    SELECT o.*, (
               SELECT min(p.partner_id) FROM partners p
               WHERE p.type = 'delivery' AND p.is_direct AND coalesce(p.company, '') = o.company
                 AND coalesce(p.street, '') = o.street AND coalesce(p.phone, '') = o.phone
                 AND lower(coalesce(p.name, '')) = lower(o.contact)
                 AND contains(lower(coalesce(p.zip, '')), lower(o.postcode))
           ) AS matched_partner_id
    FROM accepted_orders o
)
SELECT message_id, client_order_ref, matched_partner_id,
       matched_partner_id IS NULL AND row_number() OVER (
           PARTITION BY company, street, phone, lower(contact), lower(postcode) ORDER BY message_id, client_order_ref
       ) = 1 AS creates_address,
       coalesce('partner:' || matched_partner_id,
                'new:' || sha256(to_json([company, street, phone, lower(contact)]) || lower(postcode))) AS address_key
FROM matched
