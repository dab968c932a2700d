-- Within-race win share from the models' predicted ranks.
WITH preds AS (
  SELECT model_name, race_date, meet_code, race_id, horse_id, entry_number,
         CASE WHEN isnan(win_probability) THEN NULL ELSE win_probability END AS win_probability
  FROM prediction_log
  WHERE model_name IN ('forest', 'boost', 'logistic')
  QUALIFY row_number() OVER (PARTITION BY model_name, race_date, meet_code, race_id, horse_id
                             ORDER BY predicted_at DESC, prediction_id DESC) = 1
),
ranked AS (SELECT *, CASE WHEN win_probability IS NOT NULL THEN rank() OVER (
                 PARTITION BY model_name, race_date, meet_code, race_id ORDER BY win_probability DESC NULLS LAST) END
                 AS r
           FROM preds),
m AS (SELECT race_date, meet_code, race_id, horse_id, avg(r) AS mean_rank FROM ranked GROUP BY ALL)
SELECT race_date, meet_code, race_id, horse_id, mean_rank,
       CASE WHEN sum(1 / (mean_rank + 0.1)) OVER race IS NULL THEN 1.0 / count(*) OVER race
            ELSE (1 / (mean_rank + 0.1)) / sum(1 / (mean_rank + 0.1)) OVER race END AS win_share
FROM m WINDOW race AS (PARTITION BY race_date, meet_code, race_id)
