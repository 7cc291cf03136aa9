-- Daily price, risk and returns of every future.
SELECT * EXCLUDE (vintage) FROM panel_vintages WHERE vintage = 'new'
