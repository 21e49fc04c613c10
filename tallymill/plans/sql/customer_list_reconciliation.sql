SELECT
    coalesce(e.customer_id, c.customer_id) AS customer_id,
    customer_name AS erp_name,
    min(name) AS crm_name,
    count(c.id) AS company_count,
    CASE
        WHEN company_count = 0 THEN 'erp_only'
        WHEN count(e.customer_id) = 0 THEN 'crm_only'
        WHEN company_count > 1 THEN 'duplicate'
        WHEN lower(trim(coalesce(customer_name, ''), ' ')) <> lower(trim(coalesce(crm_name, ''), ' '))
            THEN 'name_differs'
        ELSE 'matched'
    END AS status
FROM erp_customers e FULL JOIN (FROM $companies_ingest WHERE customer_id IS NOT NULL) c ON c.customer_id = e.customer_id
GROUP BY 1, 2
