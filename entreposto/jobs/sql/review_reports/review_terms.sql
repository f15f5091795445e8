SELECT * FROM review_words ANTI JOIN stop_words USING (word) WHERE length(word) >= 3
