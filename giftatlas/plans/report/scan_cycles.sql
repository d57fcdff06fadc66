SELECT 2018 AS cycle, * FROM contributions_2018 UNION ALL SELECT 2020, * FROM contributions_2020
