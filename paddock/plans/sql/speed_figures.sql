-- Finishing times against the median of their track and distance, and the day's going.
WITH newest AS (
  SELECT race_date, meet_code, race_id, horse_id, CASE WHEN finish_time > 0 AND NOT isnan(finish_time) THEN finish_time END AS finish_time
  FROM race_entries
  QUALIFY row_number() OVER (PARTITION BY race_date, meet_code, race_id, horse_id
                             ORDER BY updated_at DESC, (CASE WHEN finish_time > 0 AND NOT isnan(finish_time) THEN finish_time END) NULLS LAST) = 1
),
runs AS (
  SELECT n.*, r.race_distance
  FROM newest n JOIN (SELECT DISTINCT ON (race_date, meet_code, race_id) * FROM races) r USING (race_date, meet_code, race_id)
  WHERE n.finish_time IS NOT NULL AND r.race_distance > 0
),
standard AS (SELECT *, median(finish_time) OVER (PARTITION BY meet_code, race_distance) AS standard_time FROM runs),
goings AS (SELECT *, median(finish_time / standard_time) OVER (PARTITION BY race_date, meet_code) AS going FROM standard)
SELECT race_date, meet_code, race_id, horse_id, race_distance, finish_time, standard_time, going,
       100 * standard_time * going / finish_time AS speed_figure
FROM goings
