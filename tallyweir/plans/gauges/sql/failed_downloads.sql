SELECT station_code, cursor_date FROM ${cursor_walk} WHERE page_id IS NULL
