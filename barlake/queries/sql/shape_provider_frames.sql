SELECT * FROM shaped
