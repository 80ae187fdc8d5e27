-- The stored table reads back as the sensor table.
SELECT * FROM sensor_data
