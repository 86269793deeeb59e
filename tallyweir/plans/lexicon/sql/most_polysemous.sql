SELECT word, gender, num_senses, row_number() OVER (ORDER BY num_senses DESC, word) AS place
FROM ${entries}
QUALIFY place <= 20
