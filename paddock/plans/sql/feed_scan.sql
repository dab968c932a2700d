-- Result pages of every month from March to June 2025, pages 1 to 1000.
SELECT * FROM result_pages WHERE month BETWEEN '202503' AND '202506' AND page >= 1 AND page < 1001
