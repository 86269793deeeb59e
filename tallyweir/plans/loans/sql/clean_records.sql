WITH parsed AS (
    SELECT
        feed_seq,
        list_transform([annee, nbre_de_prets], lambda v: CASE
            WHEN regexp_full_match(v, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND try_cast(v AS DOUBLE) = floor(try_cast(v AS DOUBLE))
            THEN try_cast(try_cast(v AS DOUBLE) AS INT) END) AS numbers,
        list_transform([titre, auteur, editeur, indice, bib, cote, cat_1, cat_2], lambda v: (v)
            .replace('ãa', 'â').replace('ãe', 'ê').replace('ãi', 'î').replace('ão', 'ô').replace('ãu', 'û')
            .replace('âe', 'é').replace('áa', 'à').replace('áe', 'è').replace('ðc', 'ç')) AS texts
    FROM ${repair_alignment}
    WHERE nbre_de_prets IS NOT NULL
)
SELECT
    feed_seq, numbers[1] AS year, numbers[2] AS nb_loans, texts[1] AS title, texts[2] AS author, texts[3] AS publisher,
    texts[4] AS classification, texts[5] AS library, texts[6] AS spine_label,
    list_filter(['BB', 'TP', 'A', 'E'], lambda code: contains(texts[7], code))[1] AS audience,
    texts[8] AS media_subtype, media_type
FROM parsed JOIN loan_feed USING (feed_seq)
WHERE numbers[1] IS NOT NULL
