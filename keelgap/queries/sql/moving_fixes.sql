SELECT * FROM drop_service WHERE sog BETWEEN 1 AND 45
