SELECT DISTINCT receipt_id, sub_id, person_key, recipient_id, d.amount AS campaign_amount, g.amount AS other_amount,
    (gift_date - given_on)::INTEGER AS days_after
FROM keyed_donations d JOIN gift_rows g USING (person_key)
WHERE cycle = 2020 AND d.amount > 0 AND g.amount > 0 AND days_after BETWEEN 0 AND 30
