-- The display text of every KPI value, contributor amount and posting amount.
SELECT figure,
       CASE WHEN abs(figure) >= 1000000 THEN printf('%.1fM TL', round_even(abs(figure) / 100000, 0) / 10)
            WHEN abs(figure) >= 1000 THEN printf('%.0fk TL', round_even(abs(figure) / 1000, 0))
            ELSE printf('%.0f TL', round_even(abs(figure) / 1, 0)) END AS formatted
FROM (
    SELECT value AS figure FROM {{kpi_sums}}
    UNION SELECT amount FROM {{anomaly_contributors}}
    UNION SELECT amount FROM ledger_lines
)
