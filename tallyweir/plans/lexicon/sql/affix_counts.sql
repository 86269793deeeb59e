SELECT side, affix, count(*) AS n_words
FROM (
    SELECT unnest(['prefix', 'suffix']) AS side, unnest([word[:size], word[-size:]]) AS affix
    FROM (SELECT word, unnest(generate_series(1, least(4, word_len))) AS size FROM ${entries})
)
GROUP BY side, affix
