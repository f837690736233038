WITH dates AS (SELECT opened_on AS day FROM accounts), $window_days
SELECT account_id, if(opened_on IS NULL, NULL, day IS NOT NULL) AS in_window, closing_day, workday_offset
FROM accounts LEFT JOIN window_days ON day = opened_on
