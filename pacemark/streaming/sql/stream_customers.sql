SELECT * FROM {{customers_current}}
