SELECT * EXCLUDE (source_table) FROM raw_incidents
