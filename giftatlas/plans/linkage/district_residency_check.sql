WITH donors AS (
    SELECT DISTINCT geo_id, person_key FROM gift_rows JOIN crosswalk USING (zip5) WHERE cycle = 2020
), active AS (FROM keyed_voters WHERE status = 'ACTIVE' AND cd IS NOT NULL)
SELECT geo_id, count(DISTINCT g.person_key) AS donors,
    count(DISTINCT v.person_key) FILTER (ltrim(cd, '0') = ltrim(district_fips_code, '0')) AS registered_here,
    count(DISTINCT v.person_key) - registered_here AS registered_elsewhere,
    count(DISTINCT g.person_key) - count(DISTINCT v.person_key) AS unregistered
FROM districts LEFT JOIN donors g USING (geo_id) LEFT JOIN active v ON v.person_key = g.person_key
WHERE state_fips_code = '36' GROUP BY geo_id
