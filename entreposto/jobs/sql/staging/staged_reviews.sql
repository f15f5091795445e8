SELECT * FROM typed_reviews WHERE data IS NOT NULL AND estrelas IS NOT NULL
