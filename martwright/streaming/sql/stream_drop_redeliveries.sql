SELECT * EXCLUDE (ingested_at), make_timestamp(epoch_us(min(ingested_at))) AS ingested_at
FROM bronze_orders
GROUP BY ALL
