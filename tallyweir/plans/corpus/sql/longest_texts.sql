SELECT row_id, signature, token_count, row_number() OVER (ORDER BY token_count DESC, row_id) AS place
FROM ${measured_texts}
QUALIFY place <= 10
