SELECT
    country_id,
    latest_kg - base_kg AS change_kg,
    (latest_population - base_population) * (base_kg / base_population + latest_kg / latest_population) / 2
        AS from_population_kg,
    change_kg - from_population_kg AS from_habit_kg
FROM decade_ends
WHERE base_population > 0 AND latest_population > 0
