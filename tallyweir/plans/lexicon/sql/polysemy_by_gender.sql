SELECT
    gender, ['0', '1', '2', '3+'][level + 1] AS senses,
    count(*) FILTER (least(num_senses, 3) = level) AS n_words, n_words / count(*) AS share
FROM (SELECT gender, num_senses, unnest([0, 1, 2, 3]) AS level FROM ${entries} WHERE gender IS NOT NULL)
GROUP BY gender, level
