SELECT
    subsidiary_id,
    magic_number,
    CASE
        WHEN magic_number > 1 THEN 'highly efficient' WHEN magic_number >= 0.75 THEN 'efficient'
        WHEN magic_number >= 0.5 THEN 'acceptable' WHEN magic_number < 0.5 THEN 'inefficient'
    END AS magic_band,
    ltv_cac,
    CASE
        WHEN ltv_cac > 5 THEN 'very healthy' WHEN ltv_cac >= 3 THEN 'healthy'
        WHEN ltv_cac >= 1 THEN 'needs improvement' WHEN ltv_cac < 1 THEN 'losing money'
    END AS ltv_cac_band
FROM (SELECT DISTINCT subsidiary_id FROM erp_customers WHERE subsidiary_id IS NOT NULL)
LEFT JOIN (FROM $economics_by_scope WHERE period = 'TTM') USING (subsidiary_id)
