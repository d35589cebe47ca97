-- uses: sessions, order_totals
SELECT uid, month(first_session)::INT AS session_month, day(first_session)::INT AS session_day,
    quarter(first_session)::INT AS session_quarter,
    (isodow(first_session) - 1)::INT AS session_weekday, hour(first_session)::INT AS session_hour,
    isodow(first_session) >= 6 AS is_weekend_session,
    (isodow(first_order) - 1)::INT AS conversion_weekday
FROM sessions LEFT JOIN order_totals USING (uid)
