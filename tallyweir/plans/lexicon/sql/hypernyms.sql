-- DuckDB's \b and \s know only ASCII, so both are spelled out; ~ stands for the white space characters.
WITH found AS (
    SELECT word, regexp_extract(
        split_part(definitions, '|', 1),
        replace(
            '(?i)(?:(?:^|[^\pL\pN_])(?:est|sont|désigne|désignent|signifie|signifient|correspond(?:ent)?[~]+à'
            || '|veut(?:ent)?[~]+dire|appelée?s?|se[~]+dit|se[~]+disent)|[\pL\pN_]:)[~]+'
            || '(?:(?:une?|les?|la|des|du|de[~]+la)[~]+|l'')?([A-Za-zÀ-ÖØ-öø-ÿ''’~-]+?)'
            || '(?:[,.;]|[~]+(?:qui|que|dont|où)|$)',
            '~', '\t-\r\x85\pZ'
        ),
        1
    ).regexp_replace('^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS hypernym
    FROM ${entries}
), counts AS (
    SELECT hypernym, count(*) AS n_words, row_number() OVER (ORDER BY n_words DESC, hypernym) AS place
    FROM found WHERE hypernym <> '' GROUP BY hypernym
)
SELECT word, hypernym, n_words, CASE WHEN place <= 50 THEN place END AS top_place
FROM found JOIN counts USING (hypernym)
