workdays AS (
    SELECT t::DATE AS day, row_number() OVER (ORDER BY t) AS n
    FROM (SELECT unnest(generate_series(min(day) - INTERVAL 70 DAY, max(day) + INTERVAL 70 DAY, INTERVAL 1 DAY)) AS t FROM dates)
    WHERE isodow(t) <= 5
), window_days AS (
    SELECT w.day, c.closing_day, (w.n - c.n)::INTEGER AS workday_offset
    FROM (SELECT max(day) AS closing_day, max(n) AS n FROM workdays GROUP BY date_trunc('month', day)) c
    JOIN workdays w ON w.n BETWEEN c.n - 5 AND c.n + 2
)
