WITH entries AS ${entries},
commonest AS (
    SELECT c FROM (SELECT unnest(string_split(definitions, '')) AS c FROM entries WHERE definitions <> '')
    GROUP BY c ORDER BY count(*) DESC, c LIMIT 20
)
SELECT
    word,
    len(list_filter(letters, lambda letter: NOT list_contains(common, letter))) AS uncommon_letters,
    len(regexp_extract_all(lower(word), '[bcdfghjklmnpqrstvwxyz]{2,}')) AS clusters,
    len(list_filter(letters, lambda letter: NOT contains('aeiouyàâäéèêëïîôöùûüÿ', letter))) AS consonants,
    uncommon_letters / word_len + clusters / greatest(1, consonants) AS complexity
FROM (
    SELECT
        *, regexp_extract_all(lower(word), '\pL') AS letters,
        (SELECT coalesce(list(lower(c)), []) FROM commonest) AS common
    FROM entries
)
