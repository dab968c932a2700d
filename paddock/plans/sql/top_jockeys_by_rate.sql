-- Ten jockeys with the best career win percentage among those with at least 100 starts.
SELECT CAST(row_number() OVER (ORDER BY 100.0 * total_wins / total_races DESC, jk_no) AS INTEGER) AS position,
       jk_no, name, total_wins, total_races, 100.0 * total_wins / total_races AS win_rate_pct
FROM jockeys WHERE total_races >= 100 AND total_wins IS NOT NULL
ORDER BY win_rate_pct DESC, jk_no LIMIT 10
