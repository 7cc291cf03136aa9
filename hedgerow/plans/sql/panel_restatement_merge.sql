-- The rows in which the two vintages of the panel differ.
SELECT contract, trade_date,
       CASE WHEN o.px IS NULL THEN 'insert' WHEN n.px IS NULL THEN 'delete' ELSE 'update' END AS change_kind,
       o.px AS old_px, o.px_diff AS old_px_diff, n.px, n.ctd_dur, n.ctd_cnvx, n.px_diff, n.px_rtn, n.px_bps
FROM (SELECT * FROM panel_vintages WHERE vintage = 'old') o
FULL JOIN futures_panel n USING (contract, trade_date)
WHERE [o.px, o.ctd_dur, o.ctd_cnvx, o.px_diff] IS DISTINCT FROM [n.px, n.ctd_dur, n.ctd_cnvx, n.px_diff]
