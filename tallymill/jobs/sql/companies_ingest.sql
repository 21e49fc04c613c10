SELECT
    id,
    properties ->> 'name' AS name,
    properties ->> 'domain' AS domain,
    properties ->> 'industry' AS industry,
    try_cast(read_id(properties ->> 'employees') AS int) AS employees,
    read_money(properties ->> 'annual_revenue') AS annual_revenue,
    read_id(properties ->> 'customer_id') AS customer_id,
    read_time(properties ->> 'created_at') AS created_at,
    read_time(properties ->> 'modified_at') AS modified_at
FROM $crm_records WHERE object_type = 'companies' AND recency = 1
