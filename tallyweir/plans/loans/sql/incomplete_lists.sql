SELECT dataset_id, list_year, outcome, page_offset AS next_offset FROM ${offset_walk} WHERE page_id IS NULL
