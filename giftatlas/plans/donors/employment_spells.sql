WITH reports AS (
    SELECT person_key, gift_date, upper(trim(employer, ' ')) AS employer,
        row_number() OVER (PARTITION BY person_key ORDER BY gift_date, cycle, sub_id) AS place
    FROM reported_gifts WHERE person_key IS NOT NULL AND gift_date IS NOT NULL AND trim(employer, ' ') <> ''
)
SELECT person_key, (row_number() OVER history)::INTEGER AS spell, employer,
    min(gift_date) AS first_seen, max(gift_date) AS last_seen, count(*) AS row_count,
    lead(min(gift_date)) OVER history AS replaced_on
FROM (SELECT *, place - row_number() OVER (PARTITION BY person_key, employer ORDER BY place) AS run FROM reports)
GROUP BY person_key, employer, run
WINDOW history AS (PARTITION BY person_key ORDER BY min(place))
