SELECT 'accounts_' || coalesce(strftime(opened_on, '%Y'), 'undated') || '.csv' AS file_name, count(*) AS row_count,
       min(account_id) AS min_account_id, max(account_id) AS max_account_id, sum(balance)::DECIMAL(24, 2) AS total_balance
FROM accounts
GROUP BY ALL
