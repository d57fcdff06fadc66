WITH used AS (FROM gift_rows WHERE amount > 0 AND recipient_id IS NOT NULL)
SELECT geo_id, cycle,
    row_number() OVER (PARTITION BY geo_id, cycle ORDER BY total DESC, recipient_id)::INTEGER AS place,
    recipient_id, total,
    total::DOUBLE / sum(total) OVER (PARTITION BY geo_id, cycle) AS district_share,
    total::DOUBLE / raised AS recipient_share
FROM (SELECT geo_id, cycle, recipient_id, sum(amount) AS total FROM used JOIN crosswalk USING (zip5) GROUP BY ALL)
JOIN (SELECT cycle, recipient_id, sum(amount) AS raised FROM used GROUP BY ALL) USING (cycle, recipient_id)
QUALIFY place <= 10
