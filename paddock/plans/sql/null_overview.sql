-- Missing cells of the stored runners table (null, or NaN in floating columns).
WITH c AS (
  SELECT count(*) AS rows,
         sum((race_date IS NULL)::INT + (meet_code IS NULL)::INT + (race_id IS NULL)::INT + (horse_id IS NULL)::INT
             + (jk_no IS NULL)::INT + (trainer_id IS NULL)::INT + (entry_number IS NULL)::INT
             + (horse_race_days IS NULL)::INT + (horse_weight IS NULL)::INT + (horse_weight_diff IS NULL)::INT
             + (budam IS NULL)::INT + (budam_weight IS NULL)::INT
             + (horse_rating IS NULL OR isnan(horse_rating))::INT + (final_rank IS NULL)::INT
             + (finish_time IS NULL OR isnan(finish_time))::INT + (race_time IS NULL OR isnan(race_time))::INT
             + (win_odds IS NULL OR isnan(win_odds))::INT + (updated_at IS NULL)::INT) AS null_cells
  FROM race_entries
)
SELECT rows::BIGINT AS rows, 18 AS columns, (rows * 18)::BIGINT AS total_cells, null_cells::BIGINT AS null_cells,
       100.0 * null_cells / (rows * 18) AS null_pct,
       CASE WHEN null_cells = 0 THEN 'none' WHEN 100.0 * null_cells / (rows * 18) < 10 THEN 'low'
            WHEN 100.0 * null_cells / (rows * 18) < 30 THEN 'medium' ELSE 'high' END AS band
FROM c
