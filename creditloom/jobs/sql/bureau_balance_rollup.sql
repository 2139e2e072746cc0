SELECT * EXCLUDE (place) FROM ${report_summaries} WHERE value IS NOT NULL
