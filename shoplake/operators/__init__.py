"""DataFrame operators of the lake: cleaning, staging, sessions, facts, marts, reports and
quality checks.  Transforms take and return DataFrames; job functions named after a table
read the raw inputs from a folder, run the transforms and write their own table."""
