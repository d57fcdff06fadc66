SELECT given_on AS gift_date, zip5 IS NOT NULL AS in_district, count(*) AS gifts, sum(amount) AS total,
    max(amount) AS largest
FROM (SELECT DISTINCT * FROM keyed_donations) LEFT JOIN home_zips ON zip5 = left(donor_zip, 5)
WHERE given_on IS NOT NULL AND amount IS NOT NULL GROUP BY ALL
