SELECT recipient_id, n AS donors, sum(x) AS total,
    (sum(x) FILTER (i = (n + 1) // 2) + sum(x) FILTER (i = n // 2 + 1))::DOUBLE / 2 AS median_total,
    sum(x) FILTER (i > n - ceil(n / 10))::DOUBLE / total AS top_tenth_share,
    sum((2 * i - n - 1) * x)::DOUBLE / (n * total::DOUBLE) AS gini
FROM (
    SELECT recipient_id, sum(amount) AS x,
        row_number() OVER (PARTITION BY recipient_id ORDER BY x) AS i, count(*) OVER (PARTITION BY recipient_id) AS n
    FROM gift_rows WHERE cycle = 2020 AND recipient_id IS NOT NULL AND person_key IS NOT NULL
    GROUP BY recipient_id, person_key HAVING x > 0
) GROUP BY recipient_id, n
