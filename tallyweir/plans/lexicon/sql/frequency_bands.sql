WITH banded AS (
    SELECT *, if(lo = hi, 0, least(3, floor(4 * (frequency_index - lo) / (hi - lo))))::INT AS bin
    FROM (
        SELECT *, min(frequency_index) OVER () AS lo, max(frequency_index) OVER () AS hi
        FROM ${entries} WHERE frequency_index IS NOT NULL
    )
), grid AS (
    SELECT gender, unnest([0, 1, 2, 3]) AS bin FROM banded WHERE gender IS NOT NULL GROUP BY gender
), sizes AS (
    SELECT bin, count(*) AS size, 100 * count(*) / sum(count(*)) OVER () AS pct FROM banded GROUP BY bin
)
SELECT
    ['very rare', 'rare', 'scarce', 'uncommon'][bin + 1] AS band, gender, count(word) AS n_words,
    avg(frequency_index) AS mean_frequency, median(frequency_index) AS median_frequency,
    avg(word_len) AS mean_length, median(num_senses) AS median_senses,
    coalesce(size, 0) AS band_words, coalesce(pct, 0) AS band_pct
FROM grid LEFT JOIN banded USING (bin, gender) LEFT JOIN sizes USING (bin)
GROUP BY bin, gender, size, pct
