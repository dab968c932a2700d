-- Stored runner columns at least half missing (none in these tables, so the check is the empty result).
WITH c AS (
  SELECT count(*) AS n,
         [count_if(race_date IS NULL), count_if(meet_code IS NULL), count_if(race_id IS NULL), count_if(horse_id IS NULL),
          count_if(jk_no IS NULL), count_if(trainer_id IS NULL), count_if(entry_number IS NULL),
          count_if(horse_race_days IS NULL), count_if(horse_weight IS NULL), count_if(horse_weight_diff IS NULL),
          count_if(budam IS NULL), count_if(budam_weight IS NULL), count_if(horse_rating IS NULL OR isnan(horse_rating)),
          count_if(final_rank IS NULL), count_if(finish_time IS NULL OR isnan(finish_time)),
          count_if(race_time IS NULL OR isnan(race_time)), count_if(win_odds IS NULL OR isnan(win_odds)),
          count_if(updated_at IS NULL)] AS m
  FROM race_entries
),
names AS (SELECT ['race_date', 'meet_code', 'race_id', 'horse_id', 'jk_no', 'trainer_id', 'entry_number',
                  'horse_race_days', 'horse_weight', 'horse_weight_diff', 'budam', 'budam_weight', 'horse_rating',
                  'final_rank', 'finish_time', 'race_time', 'win_odds', 'updated_at'] AS cols),
u AS (SELECT unnest(cols) AS "column", unnest(m) AS missing, n FROM c, names)
SELECT "column", 100.0 * missing / n AS nan_percentage, 100.0 * missing / n > 50 AS drop_candidate
FROM u WHERE 100.0 * missing / n >= 50
