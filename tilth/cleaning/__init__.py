"""Data quality: raw export cleaning, table profiling, fact validation and defect-injection testing."""
