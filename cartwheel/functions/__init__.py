"""Column expressions shared by the jobs: statistics, list parsing, hashing and text."""
