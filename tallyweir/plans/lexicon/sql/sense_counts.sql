SELECT
    if(level = 8, '8+', level::VARCHAR) AS senses, count(word) AS n_words,
    n_words / nullif(sum(count(word)) OVER (), 0) AS share
FROM range(9) AS levels(level) LEFT JOIN ${entries} ON least(num_senses, 8) = level
GROUP BY level
