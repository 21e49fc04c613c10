-- Responses with status 200 and a whole JSON body that holds the expected list.
SELECT * EXCLUDE (list), list::json[] AS entries
FROM (
    SELECT *, if(json_valid(body), body, NULL)::json AS page,
        page -> if(object_type = 'transaction', 'items', 'results') AS list
    FROM api_pages WHERE http_status = 200
)
WHERE json_type(list) = 'ARRAY'
