SELECT
    page_id, record_no, dataset_id, media_type, list_year,
    r ->> 'annee' AS annee, r ->> 'nbre_de_prets' AS nbre_de_prets, r ->> 'titre' AS titre, r ->> 'auteur' AS auteur,
    r ->> 'editeur' AS editeur, r ->> 'indice' AS indice, r ->> 'bib' AS bib, r ->> 'cote' AS cote,
    r ->> 'cat_1' AS cat_1, r ->> 'cat_2' AS cat_2, outcome
FROM (
    SELECT * EXCLUDE (records), unnest(records) AS r, generate_subscripts(records, 1) AS record_no FROM ${offset_walk}
)
