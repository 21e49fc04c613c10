WITH RECURSIVE standing AS (
    SELECT DISTINCT ON (pull_id, page_no) object_type, pull_id, fetched_at, entries
    FROM $good_pages WHERE pull_id IN (SELECT pull_id FROM $pull_resume_points WHERE is_complete)
    ORDER BY response_id DESC
),
fields AS (
    SELECT object_type, pull_id, NULL::varchar AS path, unnest(entries) AS content FROM standing
    UNION ALL
    SELECT object_type, pull_id, concat_ws('.', path, names[place]), contents[place]
    FROM (
        SELECT *, json_keys(content) AS names, content -> '$.*' AS contents,
            generate_subscripts(json_keys(content), 1) AS place
        FROM fields WHERE json_type(content) = 'OBJECT'
    )
    WHERE NOT list_contains(names[place + 1:], names[place])
),
pulls AS (
    SELECT object_type, pull_id,
        lag(pull_id) OVER (PARTITION BY object_type ORDER BY min(fetched_at), pull_id) AS previous_pull_id
    FROM standing SEMI JOIN (FROM fields WHERE json_type(content) = 'OBJECT') USING (object_type, pull_id)
    GROUP BY object_type, pull_id
),
profile AS (
    SELECT object_type, pull_id, path, count(kind) AS filled, string_agg(DISTINCT kind, ',' ORDER BY kind) AS types
    FROM (SELECT *, regexp_replace(replace(nullif(lower(json_type(content)), 'null'), 'varchar', 'string'),
        'u?bigint|double', 'number') AS kind FROM fields WHERE path IS NOT NULL)
    GROUP BY ALL
)
SELECT object_type, pull_id, path, coalesce(own.previous_pull_id, earlier.previous_pull_id) AS previous_pull_id,
    coalesce(own.filled, 0) AS filled_count, own.types, earlier.types AS previous_types,
    CASE WHEN coalesce(own.previous_pull_id, earlier.previous_pull_id) IS NULL THEN 'first'
        WHEN earlier.filled IS NULL THEN 'new' WHEN own.filled IS NULL THEN 'vanished'
        WHEN own.types <> earlier.types THEN 'retyped' ELSE 'same' END AS change
FROM (FROM pulls JOIN profile USING (object_type, pull_id)) own
FULL JOIN (
    FROM pulls JOIN (SELECT * RENAME (pull_id AS previous_pull_id) FROM profile) USING (object_type, previous_pull_id)
) earlier USING (object_type, pull_id, path)
