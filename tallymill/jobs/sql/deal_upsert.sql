WITH versions AS (
    SELECT *, pulled_at AS seen_at, true AS stored FROM $typed_deals
    UNION ALL BY NAME
    SELECT
        read_id(id) AS deal_id,
        coalesce(read_money(properties ->> 'amount'), 0) AS amount,
        coalesce(read_double(properties ->> 'probability'), 0) AS probability,
        properties ->> 'stage_id' AS stage_id,
        properties ->> 'owner_id' AS owner_id,
        read_time(properties ->> 'closed_at') AS closed_at,
        lower(properties ->> 'is_closed') IS DISTINCT FROM 'true' AS is_open,
        lower(properties ->> 'is_won') IS NOT DISTINCT FROM 'true' AS is_won,
        fetched_at AS seen_at, response_id, place, false AS stored
    FROM $crm_records WHERE object_type = 'deals' AND deal_id IS NOT NULL AND properties IS NOT NULL
)
SELECT
    deal_id, amount, probability, stage_id, owner_id, closed_at, is_open, is_won, seen_at,
    CASE WHEN stored THEN 'kept' WHEN bool_or(stored) OVER (PARTITION BY deal_id)
        THEN 'replaced' ELSE 'inserted' END AS action
FROM versions
QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY seen_at DESC, stored DESC, response_id DESC, place DESC) = 1
