SELECT recipient_id, firm, gift_date, count(*) AS donors, sum(given) AS total,
    first(person_key ORDER BY given DESC, person_key) AS lead_donor
FROM (
    SELECT recipient_id, firm, gift_date, person_key, sum(amount) AS given FROM reported_gifts
    WHERE cycle = 2020 AND amount > 0 AND COLUMNS(['person_key', 'recipient_id', 'firm', 'gift_date']) IS NOT NULL
    GROUP BY ALL
) GROUP BY ALL HAVING donors >= 3
