WITH cutoffs AS (
    SELECT range::DATE AS cutoff FROM range(DATE '2019-01-01', DATE '2021-01-01', INTERVAL 3 MONTH)
), own_gifts AS (
    SELECT DISTINCT receipt_id, lower(donor_zip || '+' || donor_first_name || '+' || donor_last_name) AS person_key,
        make_timestamp(epoch_us(donated_at))::DATE AS given_on, amount
    FROM campaign_donations WHERE amount > 0
), prospects AS (
    SELECT cutoff, person_key, sum(amount) AS given
    FROM reported_gifts gifts JOIN cutoffs ON gift_date < cutoff
    WHERE amount > 0 AND person_key IS NOT NULL
        AND NOT EXISTS (FROM own_gifts WHERE own_gifts.person_key = gifts.person_key AND given_on < cutoff)
    GROUP BY cutoff, person_key
), ranked AS (
    SELECT cutoff,
        10 * (row_number() OVER (PARTITION BY cutoff ORDER BY given DESC, person_key) - 1)
            // count(*) OVER (PARTITION BY cutoff) + 1 AS decile,
        (
            SELECT sum(amount) FROM own_gifts WHERE own_gifts.person_key = prospects.person_key
                AND given_on >= cutoff AND given_on < cutoff + INTERVAL 3 MONTH
        ) AS gave
    FROM prospects
)
SELECT cutoff, decile::INTEGER AS decile, count(*) AS prospects, count(gave) AS converted,
    coalesce(sum(gave), 0) AS raised,
    count(gave) / count(*) / nullif(sum(count(gave)) OVER whole / sum(count(*)) OVER whole, 0) AS lift
FROM ranked GROUP BY cutoff, ranked.decile WINDOW whole AS (PARTITION BY cutoff)
