"""End-to-end jobs: each reads its input tables, runs one pipeline stage and writes the results."""
