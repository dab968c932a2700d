-- Jockey and trainer ranked starts and wins on earlier race days, career and 365 days.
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
jd AS (SELECT jk_no, race_date, count(final_rank) AS n, count_if(final_rank = 1) AS w FROM runners GROUP BY ALL),
td AS (SELECT trainer_id, race_date, count(final_rank) AS n, count_if(final_rank = 1) AS w FROM runners GROUP BY ALL),
j AS (SELECT jk_no, race_date, sum(n) OVER a AS tr, sum(w) OVER a AS tw, sum(n) OVER y AS yr, sum(w) OVER y AS yw FROM jd
      WINDOW a AS (PARTITION BY jk_no ORDER BY datediff('day', DATE '1970-01-01', race_date)
                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
             y AS (PARTITION BY jk_no ORDER BY datediff('day', DATE '1970-01-01', race_date)
                   RANGE BETWEEN 365 PRECEDING AND 1 PRECEDING)),
t AS (SELECT trainer_id, race_date, sum(n) OVER a AS tr, sum(w) OVER a AS tw, sum(n) OVER y AS yr, sum(w) OVER y AS yw FROM td
      WINDOW a AS (PARTITION BY trainer_id ORDER BY datediff('day', DATE '1970-01-01', race_date)
                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
             y AS (PARTITION BY trainer_id ORDER BY datediff('day', DATE '1970-01-01', race_date)
                   RANGE BETWEEN 365 PRECEDING AND 1 PRECEDING))
SELECT r.race_date, r.meet_code, r.race_id, r.horse_id,
       CAST(coalesce(j.tr, 0) AS BIGINT) AS jockey_total_races, CAST(coalesce(j.tw, 0) AS BIGINT) AS jockey_total_wins,
       CAST(coalesce(j.yr, 0) AS BIGINT) AS jockey_year_races, CAST(coalesce(j.yw, 0) AS BIGINT) AS jockey_year_wins,
       CAST(coalesce(t.tr, 0) AS BIGINT) AS trainer_total_races, CAST(coalesce(t.tw, 0) AS BIGINT) AS trainer_total_wins,
       CAST(coalesce(t.yr, 0) AS BIGINT) AS trainer_year_races, CAST(coalesce(t.yw, 0) AS BIGINT) AS trainer_year_wins
FROM runners r LEFT JOIN j USING (jk_no, race_date) LEFT JOIN t USING (trainer_id, race_date)
