-- Every delivered line with its cells (null if the quoting is broken) and its file's header.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY file_kind, file_name ORDER BY line_id) AS line_no
    FROM source_lines
    JOIN (VALUES
        ('coffee', ',', 0, ['Country_Code', 'Country_Name', 'Market_Year', 'Attribute_Description', 'Value']),
        ('population', ',', 4, ['Country Name', 'Country Code']),
        ('countries', ';', 0, ['ISO2 CODE', 'ISO3 CODE', 'ONU CODE', 'LABEL EN', 'geo_point_2d']),
        ('crosswalk', ',', 0, ['usda_code', 'usda_name', 'iso3', 'note'])
    ) AS formats (file_kind, separator, preamble, needed) USING (file_kind)
), unmarked AS (
    SELECT
        *,
        if(line_no = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) AS line,
        replace('("(?:[^"]|"")*"|[^",][^,]*|),', ',', separator) AS closed_cell
    FROM numbered
), cut AS (
    SELECT
        *,
        line_no > preamble AND NOT regexp_full_match(line, '[ \t]*') AS is_filled,
        CASE WHEN regexp_full_match(line || separator, '(?:' || closed_cell || ')+') THEN
            [if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell)
             FOR cell IN regexp_extract_all(line || separator, closed_cell, 1)]
        END AS cells
    FROM unmarked
), headers AS (
    SELECT DISTINCT ON (file_kind, file_name) file_kind, file_name, line_no AS header_no, cells AS header
    FROM cut
    WHERE is_filled
    ORDER BY file_kind, file_name, line_no
)
SELECT
    file_kind, file_name, line_id, line_text, cells, header,
    coalesce(list_has_all(header, needed), false) AS header_ok,
    CAST(coalesce(len(header), 0) AS INTEGER) AS header_cells,
    coalesce(is_filled AND line_no > header_no, false) AS is_data,
    CASE WHEN is_data AND cells IS NULL THEN 'broken quoting'
         WHEN is_data AND len(cells) > header_cells THEN 'too many cells' END AS fault
FROM cut
LEFT JOIN headers USING (file_kind, file_name)
