-- Every contribution row, with its cycle, key, real recipient and firm.
CREATE VIEW gift_rows AS
SELECT *,
    left(zip_code, 5) AS zip5,
    CASE WHEN contains(name, ', ') THEN lower(
        left(zip_code, 5) || '+' || regexp_extract(name, ', ([^ ]*)', 1) || '+' || regexp_extract(name, '^[^ ,]*')
    ) END AS person_key,
    CASE cmte_id WHEN 'C00401224' THEN nullif(regexp_extract(memo_text, 'C[0-9]+'), '') ELSE cmte_id END
        AS recipient_id,
    CASE WHEN upper(trim(employer, ' ')) NOT IN ('', 'RETIRED', 'NOT EMPLOYED', 'SELF-EMPLOYED', 'NONE')
        THEN upper(trim(employer, ' ')) END AS firm,
    transaction_amt AS amount,
    transaction_dt AS gift_date
FROM (SELECT 2018 AS cycle, * FROM contributions_2018 UNION ALL SELECT 2020, * FROM contributions_2020);

-- The same without exact copies.
CREATE VIEW reported_gifts AS
SELECT DISTINCT * FROM gift_rows;

-- Positive gifts from a donor with a key to a recipient.
CREATE VIEW support_rows AS
SELECT * FROM gift_rows WHERE amount > 0 AND person_key IS NOT NULL AND recipient_id IS NOT NULL;

CREATE VIEW committee_rows AS
SELECT 2018 AS cycle, cmte_id AS recipient_id, cmte_nm FROM committees_2018
UNION ALL SELECT 2020, cmte_id, cmte_nm FROM committees_2020;

CREATE VIEW committee_names AS
SELECT cycle, recipient_id, min(cmte_nm) AS cmte_nm FROM committee_rows GROUP BY ALL;

-- Gifts to registered committees, ranked per donor and labelled.
CREATE VIEW itemised_gifts AS
SELECT *,
    row_number() OVER (
        PARTITION BY cycle, person_key ORDER BY amount DESC NULLS LAST, cmte_nm NULLS LAST, sub_id
    )::INTEGER AS top_k,
    '$' || regexp_replace(amount::VARCHAR, '\.?0+$', '') || ' ' || cmte_nm AS label,
    ' ' || occupation || '/' || employer AS job
FROM gift_rows JOIN committee_rows USING (cycle, recipient_id);

CREATE VIEW donor_summaries AS
SELECT cycle, person_key, sum(amount) AS total, max(amount) AS largest, count(amount) AS number_of_donations,
    string_agg(label, ',' ORDER BY top_k) FILTER (top_k <= 5) AS list,
    CASE cycle WHEN 2020 THEN string_agg(DISTINCT job, ',' ORDER BY job) ELSE string_agg(job, ',' ORDER BY job) END
        AS employment
FROM itemised_gifts WHERE person_key IS NOT NULL GROUP BY cycle, person_key;

CREATE VIEW keyed_voters AS
SELECT *, lower(rzip5 || '+' || firstname || '+' || lastname) AS person_key FROM voters;

CREATE VIEW keyed_contacts AS
SELECT *, lower(zip || '+' || firstname || '+' || lastname) AS person_key FROM contacts;

CREATE VIEW keyed_donations AS
SELECT *, lower(donor_zip || '+' || donor_first_name || '+' || donor_last_name) AS person_key,
    make_timestamp(epoch_us(donated_at))::DATE AS given_on
FROM campaign_donations;

CREATE VIEW voter_records AS
SELECT person_key AS voter_key,
    max(COLUMNS(* EXCLUDE (sboeid, lastname, firstname, rzip5, voterhistory, person_key))),
    max(sboeid) AS sboeid,
    string_agg(DISTINCT voterhistory, ',' ORDER BY voterhistory) AS voterhistory
FROM keyed_voters GROUP BY person_key;

CREATE VIEW contact_records AS
SELECT person_key AS contact_key, max(COLUMNS(* EXCLUDE (firstname, lastname, person_key)))
FROM keyed_contacts GROUP BY person_key;

CREATE VIEW donation_totals AS
SELECT person_key, sum(amount) AS total_to_candidate FROM keyed_donations GROUP BY person_key;

CREATE VIEW cycles_side_by_side AS
SELECT person_key,
    a.total AS total_2018, b.total AS total_2020,
    a.largest AS largest_2018, b.largest AS largest_2020,
    a.number_of_donations AS number_of_donations_2018, b.number_of_donations AS number_of_donations_2020,
    a.list AS list_2018, b.list AS list_2020,
    a.employment AS employment_2018, b.employment AS employment_2020
FROM (FROM donor_summaries WHERE cycle = 2018) a
FULL JOIN (FROM donor_summaries WHERE cycle = 2020) b USING (person_key);

-- The report row of every donor in the country.
CREATE VIEW report_rows AS
SELECT d.*, v.*, c.*, t.total_to_candidate
FROM cycles_side_by_side d
LEFT JOIN voter_records v ON v.voter_key = d.person_key
LEFT JOIN contact_records c ON c.contact_key = d.person_key
LEFT JOIN donation_totals t ON t.person_key = d.person_key;

-- The 2020 contributions after all updates.
CREATE VIEW updated_contributions AS
SELECT DISTINCT *, false AS from_update FROM contributions_2020
WHERE sub_id NOT IN (SELECT sub_id FROM contribution_updates)
UNION ALL
SELECT DISTINCT * EXCLUDE (update_id, issued_at, is_deleted), true FROM contribution_updates
WHERE NOT is_deleted AND update_id IN (SELECT max(update_id) FROM contribution_updates GROUP BY sub_id);

-- The edges of all districts and ZIP areas; a shape's name tells the two kinds apart.
CREATE VIEW shape_edges AS
SELECT shape, i, ring[i][1] AS x1, ring[i][2] AS y1, ring[i + 1][1] AS x2, ring[i + 1][2] AS y2,
    least(x1, x2) AS west, greatest(x1, x2) AS east, least(y1, y2) AS south, greatest(y1, y2) AS north
FROM (
    SELECT shape, ring, unnest(range(1, len(ring))) AS i FROM (
        SELECT 'D' || geo_id AS shape, unnest(flatten(district_geom)) AS ring FROM districts
        UNION ALL SELECT 'Z' || zip_code, unnest(flatten(zip_code_geom)) FROM zip_areas
    )
);

-- Shapes meet if two edges do, or if a ring of one starts inside the other.
CREATE VIEW shape_meetings AS
SELECT DISTINCT least(a, b) AS a, greatest(a, b) AS b FROM (
    WITH binned AS (
        SELECT *, unnest(generate_series(floor(south * 8)::BIGINT, floor(north * 8)::BIGINT)) AS band FROM (
            SELECT *, unnest(generate_series(floor(west * 8)::BIGINT, floor(east * 8)::BIGINT)) AS strip
            FROM shape_edges
        )
    )
    SELECT e.shape AS a, f.shape AS b
    FROM binned e JOIN binned f USING (band, strip)
    WHERE e.west <= f.east AND f.west <= e.east AND e.south <= f.north AND f.south <= e.north
        AND sign((e.x2 - e.x1) * (f.y1 - e.y1) - (e.y2 - e.y1) * (f.x1 - e.x1))
            * sign((e.x2 - e.x1) * (f.y2 - e.y1) - (e.y2 - e.y1) * (f.x2 - e.x1)) <= 0
        AND sign((f.x2 - f.x1) * (e.y1 - f.y1) - (f.y2 - f.y1) * (e.x1 - f.x1))
            * sign((f.x2 - f.x1) * (e.y2 - f.y1) - (f.y2 - f.y1) * (e.x2 - f.x1)) <= 0
    UNION ALL
    SELECT p.shape, e.shape
    FROM (SELECT DISTINCT shape, x1 AS x, y1 AS y FROM shape_edges WHERE i = 1) p
    JOIN (SELECT DISTINCT * EXCLUDE (strip) FROM binned) e ON e.band = floor(p.y * 8)
    WHERE e.south <= p.y AND p.y < e.north AND p.x < e.x1 + (p.y - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
    GROUP BY p.shape, p.x, p.y, e.shape HAVING count(*) & 1 = 1
) WHERE a <> b;

CREATE VIEW crosswalk AS
SELECT a[2:] AS geo_id, b[2:] AS zip5 FROM shape_meetings WHERE a[1] = 'D' AND b[1] = 'Z';

CREATE VIEW neighbours AS
SELECT a[2:] AS zip_a, b[2:] AS zip_b FROM shape_meetings WHERE a[1] = 'Z';

-- The ZIP codes of the campaign's district.
CREATE VIEW home_zips AS
SELECT DISTINCT zip5 FROM crosswalk JOIN districts USING (geo_id)
WHERE state_fips_code = '36' AND district_fips_code = '07';
