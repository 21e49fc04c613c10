WITH standing AS (
    SELECT DISTINCT ON (pull_id, page_no) *, (page ->> 'hasMore') IS DISTINCT FROM 'true' AS is_final
    FROM $good_pages
    WHERE object_type = 'transaction' AND page_no >= 0
        AND pull_id IN (SELECT pull_id FROM $pull_resume_points WHERE is_complete)
    ORDER BY response_id DESC
),
result AS (FROM standing QUALIFY page_no <= min(if(is_final, page_no, NULL)) OVER (PARTITION BY pull_id)),
items AS (
    SELECT pull_id, row_number() OVER (PARTITION BY pull_id ORDER BY page_no, place) - 1 AS row_no, item
    FROM (SELECT pull_id, page_no, unnest(entries) AS item, generate_subscripts(entries, 1) AS place FROM result)
    WHERE json_type(item) = 'OBJECT'
),
given AS (
    SELECT DISTINCT ON (pull_id, row_no, column_name) *
    FROM (SELECT pull_id, row_no, unnest(json_keys(item)) AS column_name, unnest(item -> '$.*') AS cell,
        generate_subscripts(json_keys(item), 1) AS place FROM items)
    ORDER BY place DESC
)
SELECT pull_id, row_no, column_name,
    coalesce(regexp_replace(replace(lower(json_type(cell)), 'varchar', 'string'), 'u?bigint|double', 'number'),
        'absent') AS value_type,
    if(value_type = 'string', cell ->> '$', NULL) AS text_value,
    if(value_type IN ('string', 'null'), NULL, cell::varchar) AS json_value
FROM items JOIN (SELECT DISTINCT pull_id, column_name FROM given) USING (pull_id)
LEFT JOIN given USING (pull_id, row_no, column_name)
