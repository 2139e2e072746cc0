SELECT * EXCLUDE (place) FROM ${credit_card_block} WHERE value IS NOT NULL
