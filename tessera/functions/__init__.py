"""Column expressions used by the jobs: text tokenising and cleaning, number parsing, key-hash sampling."""
