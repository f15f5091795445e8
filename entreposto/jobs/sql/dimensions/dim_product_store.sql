SELECT * FROM merged_store_products WHERE nome IS NOT NULL AND preco IS NOT NULL
