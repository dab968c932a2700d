-- The three most likely winners of each race by the forest model.
WITH preds AS (
  SELECT model_name, race_date, meet_code, race_id, horse_id, entry_number,
         CASE WHEN isnan(win_probability) THEN NULL ELSE win_probability END AS win_probability
  FROM prediction_log
  WHERE model_name IN ('forest', 'boost', 'logistic')
  QUALIFY row_number() OVER (PARTITION BY model_name, race_date, meet_code, race_id, horse_id
                             ORDER BY predicted_at DESC, prediction_id DESC) = 1
)
SELECT race_date, meet_code, race_id, CAST(pick_order AS INTEGER) AS pick_order, horse_id, entry_number, win_probability
FROM (SELECT *, row_number() OVER (PARTITION BY race_date, meet_code, race_id
                                   ORDER BY win_probability DESC, entry_number, horse_id) AS pick_order
      FROM preds WHERE model_name = 'forest' AND win_probability IS NOT NULL)
WHERE pick_order <= 3
