WITH RECURSIVE records AS (
    SELECT *, list_distinct([letters[start:start + 2] FOR start IN range(1, length(letters) - 1)]) AS grams
    FROM (
        SELECT *, regexp_replace(lower(name), '[^\p{L}\p{Nd}]', '', 'g') AS letters
        FROM (
            SELECT id AS company_id, name FROM $companies_ingest ANTI JOIN erp_customers USING (customer_id)
            UNION ALL BY NAME
            SELECT customer_id, customer_name AS name FROM erp_customers ANTI JOIN $companies_ingest USING (customer_id)
        )
    )
),
members AS (SELECT company_id, customer_id, len(grams) AS n, unnest(grams) AS gram FROM records),
candidates AS (
    SELECT *, row_number() OVER (ORDER BY similarity DESC, company_id, customer_id) AS place
    FROM (
        SELECT a.company_id, b.customer_id, count(*) / (a.n + b.n - count(*)) AS similarity
        FROM members a JOIN members b USING (gram) WHERE a.company_id IS NOT NULL AND b.customer_id IS NOT NULL
        GROUP BY a.company_id, b.customer_id, a.n, b.n HAVING similarity >= 0.5
    )
),
passes AS (
    SELECT 0::bigint AS place, []::varchar[] AS companies, []::bigint[] AS customers
    UNION ALL
    SELECT min(c.place), list_append(companies, arg_min(company_id, c.place)),
        list_append(customers, arg_min(customer_id, c.place))
    FROM passes JOIN candidates c ON c.place > passes.place
    WHERE NOT list_contains(companies, company_id) AND NOT list_contains(customers, customer_id)
    GROUP BY companies, customers
)
SELECT company_id, links.customer_id, similarity, coalesce(n, 0) AS candidate_count,
    CASE WHEN similarity IS NOT NULL THEN 'linked' WHEN n > 0 THEN 'taken' ELSE 'no_candidate' END AS status
FROM records
LEFT JOIN (FROM candidates SEMI JOIN passes USING (place)) links USING (company_id)
LEFT JOIN (SELECT company_id, count(*) AS n FROM candidates GROUP BY company_id) USING (company_id)
WHERE company_id IS NOT NULL
