-- Runners joined to their race, horse and people snapshots.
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
races1 AS (SELECT DISTINCT ON (race_date, meet_code, race_id) * FROM races)
SELECT r.race_date, r.meet_code, r.race_id, r.horse_id, r.jk_no, r.trainer_id, r.entry_number, r.horse_weight,
       r.horse_weight_diff, r.horse_race_days, r.budam, r.budam_weight, r.horse_rating, r.final_rank, r.finish_time,
       h.age AS horse_age, h.rank AS horse_class, h.name AS horse_name, h.gender, h.total_races, h.total_win_rate,
       h.total_place_rate, h.year_races, h.year_win_rate, h.year_place_rate, c.race_distance, c.total_horses,
       c.planned_horses, c.race_grade, c.track_condition, c.weather, c.weight_type,
       coalesce(j.total_races, 0) AS jockey_total_races, coalesce(j.total_wins, 0) AS jockey_total_wins,
       coalesce(j.year_races, 0) AS jockey_year_races, coalesce(j.year_wins, 0) AS jockey_year_wins,
       coalesce(t.rc_cnt_t, 0) AS trainer_total_races, coalesce(t.ord1_cnt_t, 0) AS trainer_total_wins,
       coalesce(t.rc_cnt_y, 0) AS trainer_year_races, coalesce(t.ord1_cnt_y, 0) AS trainer_year_wins
FROM runners r JOIN races1 c USING (race_date, meet_code, race_id) JOIN horses h USING (horse_id)
     LEFT JOIN jockeys j USING (jk_no) LEFT JOIN trainers t USING (trainer_id)
WHERE r.race_date BETWEEN DATE '2016-01-01' AND DATE '2025-12-31'
