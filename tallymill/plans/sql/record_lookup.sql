SELECT
    d.customer_id, c.customer_id IS NOT NULL AS found, customer_name, industry, subsidiary_id,
    CASE c.is_inactive WHEN 'T' THEN true WHEN 'F' THEN false END AS is_inactive
FROM (SELECT DISTINCT customer_id FROM crm_deals WHERE customer_id IS NOT NULL) d
LEFT JOIN erp_customers c ON c.customer_id = d.customer_id
