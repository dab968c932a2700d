-- The five most recent stored runners.
SELECT CAST(row_number() OVER (ORDER BY race_date DESC, meet_code DESC, race_id DESC, horse_id, updated_at DESC) AS INTEGER)
         AS position, race_date, meet_code, race_id, horse_id, final_rank, updated_at
FROM race_entries
ORDER BY race_date DESC, meet_code DESC, race_id DESC, horse_id, updated_at DESC
LIMIT 5
