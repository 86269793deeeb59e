SELECT
    list_name, row_number() OVER (PARTITION BY list_name ORDER BY occurrences DESC, token) AS place, token, occurrences
FROM (SELECT *, unnest(['all', 'content']) AS list_name FROM ${token_counts})
WHERE list_name = 'all' OR token NOT IN (SELECT word FROM stop_words WHERE lang = 'en')
QUALIFY place <= if(list_name = 'all', 10000, 20)
