-- Ten jockeys with the most career wins.
SELECT CAST(row_number() OVER (ORDER BY total_wins DESC, jk_no) AS INTEGER) AS position, jk_no, name, total_wins,
       total_races, 100.0 * total_wins / greatest(coalesce(total_races, 1), 1) AS win_rate_pct
FROM jockeys WHERE total_wins IS NOT NULL
ORDER BY total_wins DESC, jk_no LIMIT 10
