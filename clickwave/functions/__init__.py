"""Column functions: record and report text formats and string measures."""
