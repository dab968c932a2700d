-- Mean of the three models' latest probabilities per runner.
WITH preds AS (
  SELECT model_name, race_date, meet_code, race_id, horse_id, entry_number,
         CASE WHEN isnan(win_probability) THEN NULL ELSE win_probability END AS win_probability
  FROM prediction_log
  WHERE model_name IN ('forest', 'boost', 'logistic')
  QUALIFY row_number() OVER (PARTITION BY model_name, race_date, meet_code, race_id, horse_id
                             ORDER BY predicted_at DESC, prediction_id DESC) = 1
)
SELECT race_date, meet_code, race_id, horse_id, avg(win_probability) AS mean_probability,
       CAST(count(win_probability) AS INTEGER) AS models_used,
       CASE WHEN avg(win_probability) > 0.5 THEN 1 ELSE 0 END AS positive
FROM preds GROUP BY race_date, meet_code, race_id, horse_id
