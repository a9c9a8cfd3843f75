"""End-to-end jobs (batch plans) and the table-driven query entry points."""
