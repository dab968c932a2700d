-- Weekly review of the bet ledger for 2025.
WITH bets AS (SELECT * FROM bet_ledger QUALIFY row_number() OVER (PARTITION BY bet_id ORDER BY placed_at) = 1),
w AS (
  SELECT date_trunc('week', race_date)::DATE AS week_start, count(*) AS total_bets, count_if(result = 'WIN') AS wins,
         coalesce(sum(amount), 0.0) AS total_stake, coalesce(sum(return_amount), 0.0) AS total_return
  FROM bets WHERE race_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' GROUP BY 1
)
SELECT week_start, CAST(total_bets AS BIGINT) AS total_bets, CAST(wins AS BIGINT) AS wins,
       wins / total_bets AS win_rate, total_stake, total_return, total_return - total_stake AS profit,
       CASE WHEN total_stake = 0 THEN 0.0 ELSE 100 * (total_return - total_stake) / total_stake END AS roi_pct
FROM w
