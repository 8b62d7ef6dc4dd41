SELECT * FROM ws
