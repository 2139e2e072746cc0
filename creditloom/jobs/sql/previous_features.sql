SELECT * EXCLUDE (place) FROM ${previous_block} WHERE value IS NOT NULL
