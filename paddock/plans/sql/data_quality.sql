-- Nine checks of stored runners and races, each runner judged by its newest rows.
WITH newest AS (
  SELECT * FROM race_entries
  QUALIFY rank() OVER (PARTITION BY race_date, meet_code, race_id, horse_id ORDER BY updated_at DESC) = 1
),
runners AS (
  SELECT race_date, meet_code, race_id, horse_id,
         coalesce(bool_or(final_rank >= 1), false) AS ranked, coalesce(bool_or(final_rank = 1), false) AS won,
         coalesce(bool_or(win_odds IS NOT NULL AND NOT isnan(win_odds)), false) AS priced,
         bool_or(jk_no IN (SELECT jk_no FROM jockeys)) AS jockey,
         bool_or(trainer_id IN (SELECT trainer_id FROM trainers)) AS trainer,
         bool_or(horse_id IN (SELECT horse_id FROM horses)) AS horse
  FROM newest GROUP BY ALL
),
stored AS (SELECT race_date, meet_code, race_id, horse_id, count(*) AS n FROM race_entries GROUP BY ALL),
sizes AS (SELECT race_date, meet_code, race_id, count(*) AS n, bool_or(ranked) AS ranked, bool_or(won) AS won FROM runners GROUP BY ALL),
checks AS (
  SELECT 'missing_rank' AS check_name, count(*) AS checked, count(*) FILTER (NOT ranked) AS failed FROM runners
  UNION ALL SELECT 'missing_odds', count(*), count(*) FILTER (NOT priced) FROM runners
  UNION ALL SELECT 'missing_race', count(*), count(*) FILTER ((race_date, meet_code, race_id) NOT IN (SELECT (race_date, meet_code, race_id) FROM races)) FROM runners
  UNION ALL SELECT 'missing_horse', count(*), count(*) FILTER (NOT horse) FROM runners
  UNION ALL SELECT 'missing_jockey', count(*), count(*) FILTER (NOT jockey) FROM runners
  UNION ALL SELECT 'missing_trainer', count(*), count(*) FILTER (NOT trainer) FROM runners
  UNION ALL SELECT 'repeated_runner', count(*), count(*) FILTER (n > 1) FROM stored
  UNION ALL SELECT 'field_size', count(*), count(*) FILTER (total_horses IS DISTINCT FROM coalesce(n, 0))
            FROM races LEFT JOIN sizes USING (race_date, meet_code, race_id)
  UNION ALL SELECT 'no_winner', count(*), count(*) FILTER (NOT won) FROM sizes WHERE ranked
)
SELECT check_name, checked, failed, CASE WHEN checked = 0 THEN 0.0 ELSE failed / checked END AS share FROM checks
