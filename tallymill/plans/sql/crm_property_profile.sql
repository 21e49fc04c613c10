WITH records AS (FROM $crm_records WHERE recency = 1),
names AS (
    SELECT object_type, property_name, bool_or(declared) AS in_catalog
    FROM (
        SELECT object_type, unnest(json_keys(properties)) AS property_name, false AS declared FROM records
        UNION ALL
        SELECT object_type, property_name, true FROM $property_catalog
    )
    WHERE object_type IN ('deals', 'contacts', 'companies') AND property_name IS NOT NULL
    GROUP BY ALL
)
SELECT
    object_type,
    property_name,
    in_catalog,
    count(id) AS record_count,
    count(id) - count(value) AS null_count,
    count(*) FILTER (trim(value, ' ') = '') AS blank_count,
    count(*) FILTER (trim(value, ' ') <> '') AS populated_count,
    null_count / nullif(record_count, 0) AS null_share,
    2 * null_count > record_count AS is_flagged
FROM (SELECT *, (properties::map(varchar, json))[property_name] ->> '$' AS value FROM names
    LEFT JOIN records USING (object_type))
GROUP BY 1, 2, 3
