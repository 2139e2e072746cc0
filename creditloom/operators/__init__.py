"""Generic DataFrame operators with no dependency on the credit data model."""
