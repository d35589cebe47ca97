-- uses: sessions, purchases
SELECT uid, sum(revenue) AS ltv_180
FROM purchases JOIN sessions USING (uid)
WHERE buy_ts < first_session + INTERVAL 181 DAY
GROUP BY uid
