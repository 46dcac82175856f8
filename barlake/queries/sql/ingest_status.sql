SELECT * FROM statuses
