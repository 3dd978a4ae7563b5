SELECT 'capped' AS gate, * FROM {{awards_capped}}
UNION ALL SELECT 'on_change', * FROM {{awards_on_change}}
