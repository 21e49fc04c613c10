-- Every pull of every deal once, with its text properties typed.
SELECT DISTINCT ON (deal_id, pulled_at)
    deal_id,
    deal_name,
    coalesce(read_money(d.amount), 0) AS amount,
    coalesce(read_double(d.probability), 0) AS probability,
    stage_id,
    pipeline_id,
    owner_id,
    customer_id,
    lead_source,
    read_time(d.closed_at) AS closed_at,
    read_time(d.created_at) AS created_at,
    read_time(d.modified_at) AS modified_at,
    pulled_at,
    lower(d.is_closed) IS DISTINCT FROM 'true' AS is_open,
    lower(d.is_won) IS NOT DISTINCT FROM 'true' AS is_won,
    NOT is_open AND lower(d.is_won) IS DISTINCT FROM 'true' AS is_lost,
    next_step,
    stage_history
FROM crm_deals d
