SELECT account_id, opened_on,
       last_day(opened_on) - CASE isodow(last_day(opened_on)) WHEN 6 THEN 1 WHEN 7 THEN 2 ELSE 0 END AS last_workday,
       (last_workday - opened_on)::INTEGER AS days_to_close
FROM accounts
