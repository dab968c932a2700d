-- Row counts of the six stored tables.
SELECT 'races' AS table_name, count(*)::BIGINT AS row_count FROM races
UNION ALL SELECT 'race_entries', count(*) FROM race_entries
UNION ALL SELECT 'horses', count(*) FROM horses
UNION ALL SELECT 'jockeys', count(*) FROM jockeys
UNION ALL SELECT 'trainers', count(*) FROM trainers
UNION ALL SELECT 'owners', count(*) FROM owners
