SELECT word, frequency_index, quantile_cont(frequency_index, 0.1) OVER () AS threshold
FROM ${entries}
QUALIFY frequency_index <= round(threshold, 12)
