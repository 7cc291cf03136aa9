-- Daily price and risk of the listed contracts.
SELECT * EXCLUDE (vintage) FROM level_vintages WHERE vintage = 'new'
