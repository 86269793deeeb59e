SELECT *, row_number() OVER (ORDER BY reversed_word) AS place
FROM (
    -- reverse() would keep a combining mark behind its letter.
    SELECT word, entry_id, array_to_string(list_reverse(regexp_extract_all(word, '(?s).')), '') AS reversed_word
    FROM ${tallyweir.plans.lexicon/entries}
)
