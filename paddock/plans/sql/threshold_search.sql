-- The lowest threshold on the 0.30..0.90 grid with the best winner precision in the second half of 2024.
WITH preds AS (
  SELECT model_name, race_date, meet_code, race_id, horse_id, entry_number,
         CASE WHEN isnan(win_probability) THEN NULL ELSE win_probability END AS win_probability
  FROM prediction_log
  WHERE model_name IN ('forest', 'boost', 'logistic')
  QUALIFY row_number() OVER (PARTITION BY model_name, race_date, meet_code, race_id, horse_id
                             ORDER BY predicted_at DESC, prediction_id DESC) = 1
),
runners AS (
  SELECT race_date, meet_code, race_id, horse_id, jk_no, trainer_id, entry_number, horse_race_days, horse_weight,
         horse_weight_diff, budam, budam_weight, horse_rating,
         CASE WHEN final_rank >= 1 THEN final_rank END AS final_rank, finish_time, race_time, win_odds, updated_at
  FROM race_entries
  QUALIFY row_number() OVER (PARTITION BY race_date, meet_code, race_id, horse_id
                             ORDER BY updated_at DESC, jk_no DESC NULLS LAST, trainer_id DESC NULLS LAST,
                                      entry_number DESC NULLS LAST, horse_race_days DESC NULLS LAST,
                                      horse_weight DESC NULLS LAST, horse_weight_diff DESC NULLS LAST,
                                      budam DESC NULLS LAST, budam_weight DESC NULLS LAST,
                                      horse_rating DESC NULLS LAST, final_rank DESC NULLS LAST,
                                      finish_time DESC NULLS LAST, race_time DESC NULLS LAST,
                                      win_odds DESC NULLS LAST) = 1
),
scores AS (
  SELECT race_date, meet_code, race_id, horse_id, min(entry_number) AS entry_number,
         avg(win_probability) AS mean_probability
  FROM preds GROUP BY race_date, meet_code, race_id, horse_id
),
tops AS (
  SELECT * FROM scores WHERE mean_probability IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY race_date, meet_code, race_id
                             ORDER BY mean_probability DESC, entry_number, horse_id) = 1
),
v AS (SELECT s.mean_probability AS p, r.final_rank = 1 AS win
      FROM scores s JOIN runners r USING (race_date, meet_code, race_id, horse_id)
      WHERE s.race_date BETWEEN DATE '2024-07-01' AND DATE '2024-12-31' AND s.mean_probability IS NOT NULL
            AND r.final_rank IS NOT NULL),
g AS (SELECT (30 + 2 * i) / 100.0 AS t FROM range(31) r(i)),
c AS (SELECT t::DOUBLE AS t, count_if(p > t) AS n, count_if(p > t AND win) AS w FROM g CROSS JOIN v GROUP BY t),
pr AS (SELECT t, n, CASE WHEN n = 0 THEN 0.0 ELSE w / n END AS precision FROM c),
best AS (SELECT * FROM pr WHERE precision > 0 ORDER BY precision DESC, t LIMIT 1),
fallback AS (SELECT 0.5 AS t, count_if(p > 0.5) AS n,
                    CASE WHEN count_if(p > 0.5) = 0 THEN 0.0 ELSE count_if(p > 0.5 AND win) / count_if(p > 0.5) END
                      AS precision FROM v)
SELECT t AS threshold, precision, n::BIGINT AS predicted_positive FROM best
UNION ALL
SELECT t, precision, n::BIGINT FROM fallback WHERE NOT EXISTS (SELECT 1 FROM best)
