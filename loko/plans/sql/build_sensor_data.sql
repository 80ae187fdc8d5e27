-- The published sensor table.
SELECT * FROM sensor_data
