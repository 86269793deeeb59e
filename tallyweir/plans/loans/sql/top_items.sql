SELECT row_id, year, title, author, media_type, nb_loans, row_number() OVER (ORDER BY nb_loans DESC, row_id) AS place
FROM ${attributed_loans}
QUALIFY place <= 20
