-- Exact ROC AUC per model from 2025 on (average ranks give ties one half).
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
  SELECT p.model_name, p.win_probability AS p, CASE WHEN r.final_rank = 1 THEN 1 ELSE 0 END AS y
  FROM preds p JOIN runners r USING (race_date, meet_code, race_id, horse_id)
  WHERE p.race_date >= DATE '2025-01-01' AND p.win_probability IS NOT NULL AND r.final_rank IS NOT NULL
  UNION ALL
  SELECT 'mean_ensemble', avg(p.win_probability), CASE WHEN any_value(r.final_rank) = 1 THEN 1 ELSE 0 END
  FROM preds p JOIN runners r USING (race_date, meet_code, race_id, horse_id)
  WHERE p.race_date >= DATE '2025-01-01' AND r.final_rank IS NOT NULL
  GROUP BY p.race_date, p.meet_code, p.race_id, p.horse_id HAVING avg(p.win_probability) IS NOT NULL
),
ranked AS (SELECT model_name, y, (rank() OVER w + count(*) OVER (PARTITION BY model_name, p) - 1 + rank() OVER w) / 2.0 AS r
           FROM scored WINDOW w AS (PARTITION BY model_name ORDER BY p)),
c AS (SELECT model_name, sum(y) AS pos, count(*) - sum(y) AS neg, sum(CASE WHEN y = 1 THEN r ELSE 0 END) AS rs
      FROM ranked GROUP BY model_name)
SELECT model_name, pos::BIGINT AS positives, neg::BIGINT AS negatives,
       CASE WHEN pos > 0 AND neg > 0 THEN (rs - pos * (pos + 1) / 2.0) / (pos * neg) END AS auc
FROM c
