SELECT * FROM flat WHERE height <= 400000
