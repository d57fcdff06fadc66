SELECT source, person_key, count(*) AS row_count FROM (
    SELECT 'contributions' AS source, person_key FROM gift_rows
    UNION ALL SELECT 'voters', person_key FROM keyed_voters
    UNION ALL SELECT 'contacts', person_key FROM keyed_contacts
    UNION ALL SELECT 'campaign_donations', person_key FROM keyed_donations
) GROUP BY ALL
