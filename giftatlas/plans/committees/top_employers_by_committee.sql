SELECT recipient_id, row_number() OVER (PARTITION BY recipient_id ORDER BY sum(amount) DESC, firm)::INTEGER AS place,
    firm, sum(amount) AS total, count(DISTINCT person_key) AS donors,
    first(job ORDER BY job_rows DESC, job) AS top_occupation
FROM (
    SELECT *, nullif(upper(trim(occupation, ' ')), '') AS job,
        count(job) OVER (PARTITION BY recipient_id, firm, job) AS job_rows
    FROM support_rows WHERE cycle = 2020 AND firm IS NOT NULL
) GROUP BY recipient_id, firm QUALIFY place <= 10
