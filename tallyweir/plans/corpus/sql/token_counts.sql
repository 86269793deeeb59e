SELECT token, count(*) AS occurrences FROM (SELECT unnest(tokens) AS token FROM ${measured_texts}) GROUP BY token
