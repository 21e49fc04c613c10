SELECT month, count(*) AS line_count, sum(amount) AS net_amount, abs(sum(amount)) AS spend FROM $sales_spend_lines
GROUP BY ALL
