-- Each bet against its runner's stored result: what is due, and whether it was paid.
WITH bets AS (SELECT DISTINCT ON (bet_id) * FROM bet_ledger),
results AS (
  SELECT race_date, meet_code, race_id, horse_id, final_rank, CASE WHEN NOT isnan(win_odds) THEN win_odds END AS odds
  FROM race_entries
  QUALIFY row_number() OVER (PARTITION BY race_date, meet_code, race_id, horse_id
                             ORDER BY updated_at DESC, final_rank NULLS LAST, odds DESC NULLS LAST) = 1
),
joined AS (
  SELECT b.*, r.race_date IS NOT NULL AS found, CASE WHEN r.final_rank >= 1 THEN r.final_rank END AS actual_rank, r.odds,
         upper(regexp_replace(b.bet_type, '^\s+|\s+$', '', 'g')) AS kind,
         CASE WHEN NOT isnan(b.amount) THEN b.amount END AS stake,
         CASE WHEN NOT isnan(b.return_amount) THEN b.return_amount END AS paid
  FROM bets b LEFT JOIN results r USING (race_date, meet_code, race_id, horse_id)
),
owed AS (
  SELECT *, CASE WHEN NOT found OR kind IS NULL OR kind NOT IN ('WIN', 'PLACE') THEN NULL
                 WHEN kind = 'WIN' AND actual_rank = 1 THEN stake * odds
                 WHEN kind = 'PLACE' AND actual_rank <= 3 THEN 1.6::DOUBLE * stake
                 ELSE 0.0::DOUBLE END AS due
  FROM joined
)
SELECT bet_id, race_date, meet_code, race_id, horse_id, bet_type, amount, return_amount, actual_rank, due,
       CASE WHEN NOT found THEN 'no_result' WHEN due IS NULL THEN 'unclear' WHEN paid IS NULL THEN 'open'
            WHEN abs(paid - due) > 1 THEN 'wrong' ELSE 'settled' END AS status
FROM owed
