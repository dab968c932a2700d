-- Histogram of missing cells per stored runner row.
WITH k AS (
  SELECT (race_date IS NULL)::INT + (meet_code IS NULL)::INT + (race_id IS NULL)::INT + (horse_id IS NULL)::INT
         + (jk_no IS NULL)::INT + (trainer_id IS NULL)::INT + (entry_number IS NULL)::INT
         + (horse_race_days IS NULL)::INT + (horse_weight IS NULL)::INT + (horse_weight_diff IS NULL)::INT
         + (budam IS NULL)::INT + (budam_weight IS NULL)::INT + (horse_rating IS NULL OR isnan(horse_rating))::INT
         + (final_rank IS NULL)::INT + (finish_time IS NULL OR isnan(finish_time))::INT
         + (race_time IS NULL OR isnan(race_time))::INT + (win_odds IS NULL OR isnan(win_odds))::INT
         + (updated_at IS NULL)::INT AS n
  FROM race_entries
)
SELECT n::INTEGER AS nulls_per_row, count(*)::BIGINT AS rows, n = 18 AS all_null, n > 9 AS over_half
FROM k GROUP BY n
