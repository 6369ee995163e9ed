-- uses: accounts
-- The storefronts with their customer's price list.
SELECT s.*, a.pricelist_id FROM storefronts s LEFT JOIN accounts a ON a.ref = s.customer_ref
