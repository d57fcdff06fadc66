WITH RECURSIVE borders(here, there) AS (FROM neighbours UNION ALL SELECT zip_b, zip_a FROM neighbours),
rings(zip5, ring) USING KEY (zip5) AS (
    SELECT zip5, 0 FROM home_zips
    UNION ALL
    SELECT DISTINCT there, ring + 1 FROM rings JOIN borders ON here = zip5
    WHERE there NOT IN (SELECT zip5 FROM recurring.rings)
)
SELECT z.zip_code, any_value(ring) AS ring, coalesce(sum(amount), 0) AS total
FROM zip_areas z
LEFT JOIN rings r ON r.zip5 = z.zip_code
LEFT JOIN gift_rows g ON g.zip5 = z.zip_code AND cycle = 2020
GROUP BY z.zip_code
