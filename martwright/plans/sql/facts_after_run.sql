-- Both sales facts as each run leaves them, with the natural keys that their surrogate keys stand for.
-- uses: load_runs, sold_in_run, versions_after_run, current_customers_after_run
WITH keyed AS (
    SELECT 'fact_vendas' AS table_name, sold.*, (
        SELECT ifnull(arg_max(customer_sk, version), 0) FROM versions_after_run AS v
        WHERE v.run_no = sold.run_no AND v.customer_id = sold.customer_id
          AND order_date BETWEEN effective_start::DATE AND effective_end::DATE
    ) AS fk_customer_sk
    FROM sold_in_run AS sold
    UNION ALL
    SELECT 'fact_vendas_current', sold.*, ifnull(customer_sk, 0)
    FROM sold_in_run AS sold
    LEFT JOIN current_customers_after_run AS c ON c.run_no = sold.run_no AND nk_customer_id = customer_id
), writes AS (
    SELECT
        * EXCLUDE (run_no, customer_id) REPLACE (if(fk_product_sk IS NULL, NULL, product_id) AS product_id),
        run_no AS written_by,
        sha256(concat_ws('||', order_id, order_item_id, fk_tempo_sk, fk_customer_sk, ifnull(fk_product_sk, 0),
                         ifnull(quantity, 0), ifnull(unit_price, 0), ifnull(discount_amount, 0),
                         ifnull(exact_gross, 0))) AS row_hash
    FROM keyed
    QUALIFY row_hash IS DISTINCT FROM lag(row_hash) OVER (PARTITION BY table_name, order_item_id ORDER BY run_no)
), kept AS (
    SELECT DISTINCT ON (run_no, table_name, order_item_id) *
    FROM load_runs JOIN writes ON written_by <= run_no
    ORDER BY written_by DESC
)
SELECT kept.*, customer_id, version, state, is_current
FROM kept LEFT JOIN versions_after_run AS v ON v.run_no = kept.run_no AND customer_sk = fk_customer_sk
