-- Each deal's latest pull, with the values that most reports derive from it.
SELECT
    *,
    amount * probability / 100 AS weighted,
    timezone('UTC', closed_at)::date AS close_date,
    floor((epoch_us(closed_at) - epoch_us(created_at)) / 86400e6) AS cycle_days
FROM $typed_pulls
QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY pulled_at DESC) = 1
