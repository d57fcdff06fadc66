WITH RECURSIVE backers AS (
    SELECT recipient_id, list(DISTINCT person_key) AS keys,
        (SELECT count(DISTINCT person_key) FROM support_rows WHERE cycle = 2020) AS everyone
    FROM support_rows WHERE cycle = 2020
    GROUP BY recipient_id HAVING len(keys) >= 5
), slates AS (
    SELECT [recipient_id] AS ids, keys, len(keys)::DOUBLE AS expected FROM backers
    UNION ALL
    SELECT list_append(ids, recipient_id), list_intersect(slates.keys, backers.keys) AS shared,
        expected * len(backers.keys) / everyone
    FROM slates JOIN backers ON recipient_id > ids[-1]
    WHERE len(shared) >= 5 AND 500 * len(shared) >= everyone
)
SELECT array_to_string(ids, ',') AS slate, len(ids)::INTEGER AS members, len(keys) AS donors, donors / expected AS lift
FROM slates WHERE len(ids) >= 3
