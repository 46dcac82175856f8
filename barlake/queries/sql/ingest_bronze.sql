SELECT * FROM new_bronze
