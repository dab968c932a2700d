-- Confidence and novice flags per ensemble runner, and whether it is listed.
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
prior AS (
  SELECT race_date, meet_code, race_id, horse_id,
         count(final_rank) OVER (PARTITION BY horse_id ORDER BY datediff('day', DATE '1970-01-01', race_date)
                                 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_total_races
  FROM runners
),
f AS (
  SELECT s.race_date, s.meet_code, s.race_id, s.horse_id, s.mean_probability,
         CAST(CASE WHEN s.mean_probability IS NOT NULL THEN rank() OVER (PARTITION BY s.race_date, s.meet_code, s.race_id
              ORDER BY s.mean_probability DESC NULLS LAST) END AS INTEGER) AS prediction_rank,
         CASE WHEN s.mean_probability > 0.6 THEN 1 ELSE 0 END AS high_confidence,
         CASE WHEN coalesce(p.prev_total_races, 0) <= 5 THEN 1 ELSE 0 END AS is_inexperienced
  FROM scores s LEFT JOIN prior p USING (race_date, meet_code, race_id, horse_id)
)
SELECT race_date, meet_code, race_id, horse_id, mean_probability, prediction_rank, high_confidence,
       CASE WHEN high_confidence = 1 THEN '🎯 강력 추천' ELSE '⚠️ 보류' END AS recommendation, is_inexperienced,
       CASE WHEN is_inexperienced = 1 THEN '🔰 신참' ELSE '' END AS experience_flag,
       high_confidence = 1 OR (is_inexperienced = 1 AND coalesce(prediction_rank, 99) <= 3) AS listed
FROM f
