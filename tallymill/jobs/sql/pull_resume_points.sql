WITH standing AS (
    SELECT DISTINCT ON (pull_id, page_no)
        pull_id, page_no, len(entries) AS records,
        NOT coalesce(if(object_type = 'transaction', (page ->> 'hasMore') = 'true',
            (page ->> '/paging/next/after') <> ''), false) AS is_final
    FROM $good_pages ORDER BY response_id DESC
),
unbroken AS (
    FROM standing WHERE page_no >= 0 QUALIFY page_no = row_number() OVER (PARTITION BY pull_id ORDER BY page_no) - 1
),
pulls AS (
    SELECT
        pull_id,
        count(DISTINCT response_id) AS responses,
        count(DISTINCT response_id) FILTER (response_id NOT IN (SELECT response_id
            FROM $good_pages)) AS failed_responses
    FROM api_pages GROUP BY pull_id
)
SELECT
    pulls.*,
    coalesce(pages, 0) AS good_pages,
    coalesce(records, 0)::bigint AS record_count,
    coalesce(ended, false) AS is_complete,
    if(is_complete, NULL, coalesce(in_a_row, 0))::int AS resume_page
FROM pulls
LEFT JOIN (SELECT pull_id, count(*) AS pages, sum(records) AS records FROM standing GROUP BY pull_id) USING (pull_id)
LEFT JOIN (SELECT pull_id, count(*) AS in_a_row, bool_or(is_final) AS ended FROM unbroken
    GROUP BY pull_id) USING (pull_id)
