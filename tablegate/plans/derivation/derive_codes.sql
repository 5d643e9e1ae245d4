SELECT ingest_seq, product_id, printf('SKU-%06d', product_id) AS sku_code,
    lower(department) || '_cat_' || ((product_id % 4 + 7) % 4 + 1) AS category_code,
    coalesce(sku = sku_code, false) AS sku_matches
FROM bronze_products
