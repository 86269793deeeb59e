SELECT feed_seq, media_type, try_cast(try_cast(annee AS DOUBLE) AS INT) AS year
FROM loan_feed
WHERE regexp_full_match(annee, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND year = try_cast(annee AS DOUBLE)
