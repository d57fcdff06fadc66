WITH links AS (
    SELECT *, count(*) OVER (PARTITION BY recipient_id) AS donors
    FROM (SELECT DISTINCT person_key, recipient_id FROM support_rows WHERE cycle = 2020)
)
SELECT recipient_id, row_number() OVER (PARTITION BY recipient_id ORDER BY jaccard DESC, other_id)::INTEGER AS place,
    other_id, shared, jaccard
FROM (
    SELECT a.recipient_id, b.recipient_id AS other_id, count(*) AS shared,
        shared / (a.donors + b.donors - shared) AS jaccard
    FROM links a JOIN links b USING (person_key) WHERE a.recipient_id <> b.recipient_id
    GROUP BY a.recipient_id, b.recipient_id, a.donors, b.donors HAVING shared >= 2
) QUALIFY place <= 10
