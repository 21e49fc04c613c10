SELECT
    object_type,
    id,
    response_id,
    fetched_at,
    min(fetched_at) OVER (PARTITION BY object_type, id) AS first_fetched_at,
    properties ->> 'modified_at' AS modified_at,
    coalesce(list_count(properties ->> '$.*'), 0)::int AS property_count
FROM $crm_records
QUALIFY recency = 1
