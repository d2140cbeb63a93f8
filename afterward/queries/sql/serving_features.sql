SELECT * FROM served
