-- Earlier ranked starts, wins and top threes of runners with at least three earlier starts.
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
),
hist AS (
  SELECT race_date, meet_code, race_id, horse_id,
         count(final_rank) OVER w AS prev_total_races,
         count_if(final_rank = 1) OVER w AS prev_wins,
         count_if(final_rank <= 3) OVER w AS prev_top3
  FROM runners
  WINDOW w AS (PARTITION BY horse_id ORDER BY datediff('day', DATE '1970-01-01', race_date)
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT race_date, meet_code, race_id, horse_id, CAST(prev_total_races AS BIGINT) AS prev_total_races,
       CAST(coalesce(prev_wins, 0) AS BIGINT) AS prev_wins, CAST(coalesce(prev_top3, 0) AS BIGINT) AS prev_top3
FROM hist WHERE prev_total_races >= 3
