SELECT * FROM mapping
