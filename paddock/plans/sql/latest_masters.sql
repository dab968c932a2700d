-- The five most recently updated rows of each master table.
SELECT * FROM (
  SELECT 'horse' AS kind, row_number() OVER (ORDER BY updated_at DESC, horse_id) AS position, horse_id AS id, name, updated_at
  FROM horses WHERE updated_at IS NOT NULL
  UNION ALL
  SELECT 'jockey', row_number() OVER (ORDER BY updated_at DESC, jk_no), jk_no, name, updated_at
  FROM jockeys WHERE updated_at IS NOT NULL
  UNION ALL
  SELECT 'trainer', row_number() OVER (ORDER BY updated_at DESC, trainer_id), trainer_id, trainer_name, updated_at
  FROM trainers WHERE updated_at IS NOT NULL
) WHERE position <= 5
