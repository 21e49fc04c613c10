WITH periods (period, first_day, months) AS (
    VALUES ('TTM', DATE '2025-05-01', 12), ('2026-Q1', DATE '2026-01-01', 3), ('2026-04', DATE '2026-04-01', 1)
),
spans AS (
    SELECT period, back, first_day - to_months(months * back) AS starts, starts + to_months(months) AS ends
    FROM periods, range(2) AS steps (back)
),
stages AS (
    SELECT DISTINCT ON (stage_id) stage_id, read_double(probability) AS chance
    FROM $stage_catalog ORDER BY entry_id DESC, position DESC
),
states AS (
    SELECT * FROM spans LEFT JOIN $typed_pulls ON timezone('UTC', pulled_at) < ends
    QUALIFY row_number() OVER (PARTITION BY period, back, deal_id ORDER BY pulled_at DESC) = 1
),
at_end AS (
    SELECT
        period, back, count(*) FILTER (is_open) AS open_count, sum(if(is_open, amount, 0)) AS open_amount,
        sum(if(is_open AND probability >= 80, amount, 0)) AS commit_amount,
        sum(if(is_open AND probability >= 50 AND probability < 80, amount, 0)) AS best_case_amount,
        sum(if(is_open AND probability < 50, amount, 0)) AS early_amount,
        sum(if(is_open, amount * coalesce(chance, 0) / 100, 0)) AS stage_weighted_amount,
        stage_weighted_amount / 500000 AS stage_coverage
    FROM states LEFT JOIN stages USING (stage_id) GROUP BY 1, 2
),
decided AS (
    SELECT
        period, back, count(*) FILTER (is_won) AS won_count, count(*) FILTER (is_lost) AS lost_count,
        sum(if(is_won, amount, 0)) AS won_amount, coalesce(avg(is_won::int), 0) AS win_rate,
        coalesce(avg(amount) FILTER (is_won), 0) AS avg_deal_size,
        coalesce(avg(cycle_days) FILTER (is_won), 0) AS avg_cycle_days
    FROM spans LEFT JOIN $current_deals ON close_date >= starts AND close_date < ends AND (is_won OR is_lost)
    GROUP BY 1, 2
),
figures AS (
    SELECT *, if(avg_cycle_days > 0, open_count * win_rate * avg_deal_size / avg_cycle_days, 0) AS velocity
    FROM decided JOIN at_end USING (period, back)
),
metrics AS (UNPIVOT figures ON COLUMNS(* EXCLUDE (period, back))::double INTO NAME metric VALUE figure)
SELECT
    period, metric, max(figure) FILTER (back = 0) AS current_value, max(figure) FILTER (back = 1) AS prior_value,
    current_value - prior_value AS change, change / nullif(abs(prior_value), 0) AS change_pct
FROM metrics
GROUP BY 1, 2
