SELECT * EXCLUDE (place) FROM ${report_features} WHERE value IS NOT NULL
