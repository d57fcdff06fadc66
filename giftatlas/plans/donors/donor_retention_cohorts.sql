SELECT cohort, date_diff('quarter', cohort, gift_date)::INTEGER AS quarters_later,
    count(DISTINCT person_key) AS donors, sum(amount) AS total, cohort_size, donors / cohort_size AS retention
FROM (
    SELECT *, count(DISTINCT person_key) OVER (PARTITION BY cohort) AS cohort_size FROM (
        SELECT *, date_trunc('quarter', min(gift_date) OVER (PARTITION BY person_key))::DATE AS cohort
        FROM reported_gifts WHERE person_key IS NOT NULL AND amount > 0 AND year(gift_date) BETWEEN 2017 AND 2020
    )
) GROUP BY cohort, quarters_later, cohort_size
