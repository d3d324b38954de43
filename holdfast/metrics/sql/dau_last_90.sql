-- uses: active_users_daily_total
SELECT day, dau, dau / nullif(max(dau) OVER (), 0) AS share_of_peak
FROM active_users_daily_total
WHERE day > $snapshot - 90
