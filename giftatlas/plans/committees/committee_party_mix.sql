SELECT *, total::DOUBLE / sum(total) OVER (PARTITION BY recipient_id) AS share FROM (
    SELECT recipient_id, coalesce(enrollment, 'UNKNOWN') AS enrollment, count(DISTINCT person_key) AS donors,
        sum(amount) AS total
    FROM support_rows LEFT JOIN voter_records ON voter_key = person_key WHERE cycle = 2020 GROUP BY 1, 2
)
