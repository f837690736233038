WITH nulls AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM accounts) ON COLUMNS(*) INTO NAME column_name VALUE n
), blanks AS (
    UNPIVOT (SELECT count(*) - count(nullif(COLUMNS(*)::VARCHAR, '')) FROM accounts) ON COLUMNS(*) INTO NAME column_name VALUE n
), counted AS (
    SELECT column_name, 'not_null' AS check_name, n FROM nulls
    UNION ALL SELECT column_name, 'mandatory_values', n FROM blanks
    UNION ALL SELECT column_name, 'numeric_values', n FROM nulls WHERE column_name IN ('age', 'balance', 'interest_rate')
    UNION ALL SELECT 'account_no', 'numeric_values', count(*) FILTER (NOT coalesce(regexp_full_match(account_no, $double), false)) FROM accounts
    UNION ALL SELECT 'account_no', 'is_numeric', count(*) FILTER (NOT regexp_full_match(account_no, $plain_number)) FROM accounts
    UNION ALL SELECT 'interest_rate', 'is_numeric', count(*) FILTER (NOT isfinite(interest_rate)) FROM accounts
    UNION ALL SELECT unnest(['age', 'balance']), 'is_numeric', 0
)
SELECT column_name, check_name, n::BIGINT AS observed, if(n = 0, 'passed', 'failed') AS status FROM counted
