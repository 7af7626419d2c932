-- Every pair of markets is compared, which only a test can afford.
WITH defeats AS MATERIALIZED (
    SELECT w.country_id AS winner, l.country_id AS loser
    FROM market_score w
    JOIN market_score l ON w.size_score >= l.size_score AND w.growth_score >= l.growth_score
    WHERE w.size_score > l.size_score OR w.growth_score > l.growth_score
), after_one AS (
    SELECT DISTINCT loser FROM defeats
), after_two AS (
    SELECT DISTINCT loser FROM defeats WHERE winner IN (SELECT * FROM after_one)
), after_three AS (
    SELECT DISTINCT loser FROM defeats WHERE winner IN (SELECT * FROM after_two)
)
SELECT
    country_id, country_name,
    CASE WHEN country_id IN (SELECT * FROM after_two) THEN 3
         WHEN country_id IN (SELECT * FROM after_one) THEN 2
         ELSE 1 END AS tier,
    size_score, growth_score, market_rank
FROM market_score
WHERE country_id NOT IN (SELECT * FROM after_three)
