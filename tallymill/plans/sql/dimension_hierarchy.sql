WITH RECURSIVE nodes AS (
    SELECT 'account' AS dimension, account_id AS node_id, parent_id FROM gl_accounts
    UNION ALL
    SELECT kind, unit_id, parent_id FROM org_units
),
placed AS (
    SELECT dimension, node_id, node_id AS root_id, 0 AS depth, node_id::varchar AS path
    FROM nodes n
    WHERE NOT EXISTS (FROM nodes p WHERE p.dimension = n.dimension AND p.node_id = n.parent_id)
    UNION ALL
    SELECT n.dimension, n.node_id, root_id, depth + 1, path || '/' || n.node_id
    FROM placed p JOIN nodes n ON n.dimension = p.dimension AND n.parent_id = p.node_id
)
SELECT dimension, node_id, root_id, depth, path, root_id IS NULL AS has_loop
FROM nodes LEFT JOIN placed USING (dimension, node_id)
