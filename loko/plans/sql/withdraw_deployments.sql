-- What is left is the table of the included entries alone.
SELECT * FROM sensor_data
