SELECT branch, count(*) AS account_count, count(*) FILTER (balance < 0) AS overdrawn_count,
       sum(balance)::DECIMAL(24, 2) AS total_balance, min(opened_on) AS first_opened, max(updated_at) AS last_updated
FROM accounts
WHERE active
GROUP BY branch
