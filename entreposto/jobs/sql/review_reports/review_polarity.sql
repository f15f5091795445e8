SELECT review_id, palavras_pontuadas, polaridade, emocao FROM review_scores
