-- Per race the most likely runner whose mean probability beats the odds-implied probability.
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
v AS (
  SELECT s.*, r.win_odds FROM scores s JOIN runners r USING (race_date, meet_code, race_id, horse_id)
  WHERE r.win_odds > 0 AND s.mean_probability > 1 / r.win_odds
  QUALIFY row_number() OVER (PARTITION BY race_date, meet_code, race_id
                             ORDER BY s.mean_probability DESC, s.entry_number, s.horse_id) = 1
)
SELECT race_date, meet_code, race_id, horse_id, entry_number, mean_probability AS predicted_prob, win_odds,
       1 / win_odds AS implied_prob
FROM v
