WITH used AS (
    SELECT recipient_id, date_trunc('week', gift_date)::DATE AS week_start, amount FROM reported_gifts
    WHERE cycle = 2020 AND recipient_id IS NOT NULL AND amount IS NOT NULL AND year(gift_date) IN (2019, 2020)
), calendar AS (
    SELECT recipient_id, unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start
    FROM used GROUP BY recipient_id
)
SELECT *,
    sum(week_total) OVER (PARTITION BY recipient_id ORDER BY week_start ROWS 3 PRECEDING) AS last_4_weeks,
    sum(week_total) OVER (PARTITION BY recipient_id ORDER BY week_start) AS cumulative
FROM (
    SELECT recipient_id, week_start, coalesce(sum(amount), 0) AS week_total
    FROM calendar LEFT JOIN used USING (recipient_id, week_start) GROUP BY recipient_id, week_start
)
