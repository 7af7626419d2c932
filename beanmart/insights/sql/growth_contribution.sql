SELECT
    country_id, base_kg, latest_kg,
    coalesce(latest_kg, 0) - coalesce(base_kg, 0) AS change_kg,
    100 * change_kg / nullif(sum(base_kg) OVER (), 0) AS contribution_pct,
    if(base_kg IS NULL, 'entered', if(latest_kg IS NULL, 'left', 'both')) AS status
FROM decade_ends
