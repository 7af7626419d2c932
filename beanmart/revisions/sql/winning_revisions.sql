SELECT usda_code, year, attribute_description AS attribute, value * 60000 AS value_kg, revision_id
FROM revision_cells
WHERE usda_code IS NOT NULL AND year IS NOT NULL AND value IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY usda_code, year, attribute_description ORDER BY released_at DESC NULLS LAST, revision_id DESC
)
