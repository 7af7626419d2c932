-- Each country's id is handed along the links, to every country with a greater one.
WITH RECURSIVE links AS (
    SELECT true_country_id AS here, mistaken_country_id AS there FROM code_collisions
    UNION
    SELECT mistaken_country_id, true_country_id FROM code_collisions
), reached (country_id, origin) AS (
    SELECT here, here FROM links
    UNION
    SELECT there, origin FROM reached JOIN links ON here = country_id WHERE origin < there
)
SELECT country_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY country_id
