SELECT * FROM filter_valid
WHERE utc_day(ts) BETWEEN DATE '2021-12-01' AND DATE '2021-12-31'
