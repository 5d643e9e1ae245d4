SELECT * EXCLUDE (ingested_at, price, middle) REPLACE (coalesce(price, middle) AS unit_price),
    price IS NULL AND middle IS NOT NULL AS price_filled
FROM (SELECT *, if(isnan(unit_price), NULL, unit_price) AS price, median(price) OVER () AS middle FROM bronze_products)
