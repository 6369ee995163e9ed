-- The partner that each customer ref stands for.
SELECT ref, partner_id, pricelist_id, carrier_refs
FROM partners
WHERE ref IS NOT NULL
QUALIFY partner_id = min(partner_id) OVER (PARTITION BY ref)
