SELECT * EXCLUDE (place) FROM ${application_block} WHERE value IS NOT NULL
