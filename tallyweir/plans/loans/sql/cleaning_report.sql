SELECT
    f.media_type, count(*) AS raw_rows,
    count(*) FILTER (status = 'repaired') AS repaired_rows,
    count(*) FILTER (status = 'unrepairable') AS unrepairable_rows,
    count(*) - count(year) AS dropped_rows, count(year) AS kept_rows
FROM loan_feed f JOIN ${repair_alignment} USING (feed_seq) LEFT JOIN ${clean_records} USING (feed_seq)
GROUP BY f.media_type
