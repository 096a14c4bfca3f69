"""Business rules as column expressions, independent of table schemas and storage."""
