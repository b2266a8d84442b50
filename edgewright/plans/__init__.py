"""End-to-end jobs that take input tables and write their results to output directories."""
