"""Business logic for the credit tables and their features, as DataFrame transformations."""
