-- Winner-class confusion metrics per model and for the mean ensemble, from 2025 on.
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
scored AS (
  SELECT model_name, race_date, meet_code, race_id, horse_id, win_probability AS p FROM preds
  UNION ALL
  SELECT 'mean_ensemble', race_date, meet_code, race_id, horse_id, avg(win_probability) FROM preds GROUP BY ALL
),
rows_ AS (
  SELECT s.model_name, s.p > 0.5 AS pred, r.final_rank = 1 AS actual
  FROM scored s JOIN runners r USING (race_date, meet_code, race_id, horse_id)
  WHERE s.race_date >= DATE '2025-01-01' AND s.p IS NOT NULL AND r.final_rank IS NOT NULL
),
c AS (SELECT model_name, count(*) AS n, count_if(pred AND actual) AS tp, count_if(pred AND NOT actual) AS fp,
             count_if(NOT pred AND actual) AS fn, count_if(NOT pred AND NOT actual) AS tn FROM rows_ GROUP BY ALL),
m AS (SELECT model_name, n, (tp + tn) / n AS accuracy,
             CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
             CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM c)
SELECT model_name, CAST(n AS BIGINT) AS rows, accuracy, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM m
