-- Every readable number text of the feeds, with its value.
-- uses: number_cells
SELECT raw_text, try_cast(numeral AS DECIMAL(18, 2)) AS parsed
FROM (SELECT DISTINCT raw_text, trim(replace(raw_text, ',', '.'), e' \t\n\r\f' || chr(11)) AS numeral FROM number_cells)
WHERE regexp_full_match(numeral, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND parsed IS NOT NULL
