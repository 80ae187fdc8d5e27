-- The published sensor table, as another process reads it.
SELECT * FROM sensor_data
