SELECT * FROM {{points_ledger}}
