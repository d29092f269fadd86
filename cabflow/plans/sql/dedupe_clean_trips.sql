SELECT DISTINCT * FROM clean
