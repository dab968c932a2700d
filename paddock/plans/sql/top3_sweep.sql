-- Top-three precision, recall and F1 per model at four thresholds, from 2025 on.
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
s AS (SELECT p.model_name, p.win_probability AS p, r.final_rank <= 3 AS y
      FROM preds p JOIN runners r USING (race_date, meet_code, race_id, horse_id)
      WHERE p.race_date >= DATE '2025-01-01' AND p.win_probability IS NOT NULL AND r.final_rank IS NOT NULL),
t AS (SELECT * FROM (VALUES (0.6), (0.7), (0.8), (0.9)) v(threshold)),
c AS (SELECT model_name, threshold::DOUBLE AS threshold, count_if(p > threshold AND y) AS tp,
             count_if(p > threshold AND NOT y) AS fp, count_if(y) AS pos
      FROM s CROSS JOIN t GROUP BY ALL),
m AS (SELECT model_name, threshold, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
             CASE WHEN pos = 0 THEN 0.0 ELSE tp / pos END AS recall FROM c)
SELECT model_name, threshold, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM m
