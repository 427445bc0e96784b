-- Every readable time text of the feeds, with its layout and its moment.
-- uses: feed_rows
SELECT raw_text, shape + if(length(raw_text) = 10, 4, 0) AS layout, try_cast(iso_text AS TIMESTAMP) AS parsed
FROM (
    SELECT
        raw_text,
        list_position(['9999-99-99', '9999/99/99', '99/99/9999', '99-99-9999'],
                      regexp_replace(raw_text[:10], '[0-9]', '9', 'g')) - 1 AS shape,
        if(shape < 2,
           replace(raw_text[:10], '/', '-'),
           concat_ws('-', raw_text[7:10], raw_text[4:5], raw_text[1:2])) || raw_text[11:] AS iso_text
    FROM (SELECT DISTINCT raw_text FROM feed_rows)
    WHERE regexp_full_match(raw_text[11:], '( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
)
WHERE shape >= 0 AND iso_text NOT LIKE '0000%' AND parsed IS NOT NULL
