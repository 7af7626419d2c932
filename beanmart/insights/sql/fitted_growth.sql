SELECT country_id, points, exp(slope) AS yearly_factor, exp(mean_log - slope * mean_offset) AS fitted_latest_kg
FROM (
    SELECT
        country_id,
        count(*) AS points,
        avg(ln(kg)) AS mean_log,
        avg(years_on) AS mean_offset,
        covar_pop(ln(kg), years_on) / var_pop(years_on) AS slope
    FROM (SELECT *, year - max(year) OVER () AS years_on FROM reported_years)
    WHERE kg > 0 AND years_on >= -10
    GROUP BY country_id
)
WHERE points >= 3
