-- DuckDB measures edits in bytes. So each pair that could be close is spelt anew, with one byte per code point.
-- uses: latest_customers
WITH named AS (
    SELECT customer_id, lower(trim(city, ' ')) AS town, lower(trim(customer_name, ' ')) AS spelt
    FROM latest_customers
    WHERE town <> '' AND spelt <> ''
), near AS MATERIALIZED (
    SELECT
        a.customer_id AS customer_a, b.customer_id AS customer_b,
        regexp_extract_all(a.spelt, '(?s).') AS letters_a, regexp_extract_all(b.spelt, '(?s).') AS letters_b,
        list_distinct(letters_a || letters_b) AS alphabet
    FROM named AS a JOIN named AS b ON a.town = b.town AND a.customer_id < b.customer_id
    WHERE CASE WHEN abs(length(a.spelt) - length(b.spelt)) <= 2 THEN levenshtein(a.spelt, b.spelt) <= 8 END
)
SELECT
    customer_a, customer_b,
    levenshtein(
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN letters_a], ''),
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN letters_b], '')
    )::INT AS distance
FROM near
WHERE distance <= 2
