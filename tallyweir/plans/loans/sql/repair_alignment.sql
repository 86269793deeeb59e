WITH records AS (
    SELECT
        feed_seq,
        [annee, nbre_de_prets, titre, auteur, editeur, indice, bib, cote, cat_1, cat_2] AS raw,
        list_transform(raw, lambda f: regexp_replace(f, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS trimmed,
        list_position(trimmed, '-') AS dash,
        CASE
            WHEN trimmed[9] IN ('A', 'E', 'BB', 'TP') THEN 'aligned'
            WHEN trimmed[10] IN ('A', 'E', 'BB', 'TP') AND dash <= 9 THEN 'repaired'
            ELSE 'unrepairable'
        END AS status
    FROM loan_feed
)
SELECT
    feed_seq, f[1] AS annee, f[2] AS nbre_de_prets, f[3] AS titre, f[4] AS auteur, f[5] AS editeur, f[6] AS indice,
    f[7] AS bib, f[8] AS cote, f[9] AS cat_1, f[10] AS cat_2, status
FROM (
    SELECT
        *, if(status = 'repaired', list_transform(raw[:dash - 1] || raw[dash + 1:], lambda v: nullif(v, '')), raw) AS f
    FROM records
)
