-- The repaired inherited versions count as opened by run 0.
-- uses: load_runs, repair_legacy_history, customer_winners, sold_in_run
WITH offered AS (
    SELECT
        0 AS opened_by, r.customer_id, r.effective_start::TIMESTAMP AS starts, customer_sk AS inherited_sk,
        row_number() OVER (PARTITION BY r.customer_id ORDER BY old.effective_start, customer_sk) AS position,
        sha256(concat(customer_name, '||', lower(email), '||', city, '||', upper(trim(state, ' ')))) AS row_hash
    FROM repair_legacy_history AS r JOIN legacy_customer_scd AS old USING (customer_sk)
    WHERE customer_sk = kept_sk
    UNION ALL
    SELECT opened_by, customer_id, starts, NULL, 0, row_hash FROM customer_winners
), openings AS (
    FROM offered
    QUALIFY opened_by = 0
         OR row_hash IS DISTINCT FROM lag(row_hash) OVER (PARTITION BY customer_id ORDER BY opened_by, position)
), versions AS (
    SELECT
        *,
        ifnull(lead(starts) OVER (PARTITION BY run_no, customer_id ORDER BY opened_by, position), '9999-12-31') AS ends
    FROM load_runs JOIN openings ON opened_by <= run_no
), sales AS (
    SELECT DISTINCT ON (order_item_id) fk_tempo_sk, if(inherited_sk = 0, NULL, opened_by) AS origin
    FROM sold_in_run AS s
    LEFT JOIN versions AS v
        ON v.run_no = s.run_no AND v.customer_id = s.customer_id AND order_date BETWEEN starts::DATE AND ends::DATE
    ORDER BY s.run_no DESC, opened_by DESC, position DESC
)
SELECT
    fk_tempo_sk, count(*) FILTER (origin = 0) AS inherited_rows, count(*) FILTER (origin > 0) AS new_rows,
    count(*) - count(origin) AS unknown_rows
FROM sales
GROUP BY fk_tempo_sk
