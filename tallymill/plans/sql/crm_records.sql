-- Every CRM record with an id, repeats included; recency is 1 on the newest of each.
SELECT
    object_type, entry ->> 'id' AS id, fetched_at, response_id, place,
    if(json_type(entry -> 'properties') = 'OBJECT', entry -> 'properties', NULL) AS properties,
    row_number() OVER (PARTITION BY object_type, id ORDER BY fetched_at DESC, response_id DESC, place DESC) AS recency
FROM (SELECT object_type, fetched_at, response_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
    FROM $good_pages)
WHERE object_type IN ('deals', 'contacts', 'companies') AND id <> ''
