-- Earlier top fives, and wins, top threes and top fives in the previous 365 days.
WITH runners AS (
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
)
SELECT race_date, meet_code, race_id, horse_id,
       CAST(coalesce(count_if(final_rank <= 5) OVER a, 0) AS BIGINT) AS prev_top5,
       CAST(coalesce(count_if(final_rank = 1) OVER y, 0) AS BIGINT) AS year_wins,
       CAST(coalesce(count_if(final_rank <= 3) OVER y, 0) AS BIGINT) AS year_top3,
       CAST(coalesce(count_if(final_rank <= 5) OVER y, 0) AS BIGINT) AS year_top5
FROM runners
WINDOW a AS (PARTITION BY horse_id ORDER BY datediff('day', DATE '1970-01-01', race_date)
             RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       y AS (PARTITION BY horse_id ORDER BY datediff('day', DATE '1970-01-01', race_date)
             RANGE BETWEEN 365 PRECEDING AND 1 PRECEDING)
