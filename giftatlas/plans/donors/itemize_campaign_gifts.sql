WITH totalled AS (
    SELECT *, sum(amount) OVER (PARTITION BY person_key ORDER BY donated_at, receipt_id) AS total_to_date
    FROM (SELECT DISTINCT * FROM keyed_donations)
    WHERE person_key IS NOT NULL AND donated_at IS NOT NULL AND amount IS NOT NULL
),
disclosed AS (
    FROM totalled QUALIFY max(total_to_date) OVER (PARTITION BY person_key ORDER BY donated_at, receipt_id) > 200
)
SELECT receipt_id, d.person_key, given_on AS gift_date, d.amount, total_to_date,
    trim(occupation, ' ') AS occupation, trim(employer, ' ') AS employer, g.gift_date AS reported_on
FROM disclosed d
LEFT JOIN gift_rows g ON g.person_key = d.person_key AND g.gift_date <= given_on
    AND trim(g.occupation, ' ') <> '' AND trim(g.employer, ' ') <> ''
QUALIFY row_number() OVER (PARTITION BY receipt_id ORDER BY g.gift_date DESC, cycle DESC, sub_id DESC) = 1
