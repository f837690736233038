SELECT row_id, updated_at::DATE AS updated_on, isodow(updated_on) >= 6 AS is_weekend,
       if(is_weekend, updated_on, updated_on + (6 - isodow(updated_on))::INTEGER) AS next_weekend_day
FROM contacts
