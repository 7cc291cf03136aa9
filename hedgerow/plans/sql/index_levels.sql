-- Index days with all three values.
SELECT * FROM index_days WHERE px IS NOT NULL AND mod_dur IS NOT NULL AND oas IS NOT NULL
