SELECT * EXCLUDE (place) FROM ${bureau_block} WHERE value IS NOT NULL
