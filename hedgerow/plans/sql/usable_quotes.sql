-- The raw rows that pass every test.
SELECT * EXCLUDE (reason) FROM raw_quotes WHERE reason IS NULL
