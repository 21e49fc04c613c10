SELECT DISTINCT ON (transaction_id) *
FROM $transaction_history_job WHERE valid_from <= TIMESTAMPTZ '2026-04-30 00:00:00Z' ORDER BY valid_from DESC
