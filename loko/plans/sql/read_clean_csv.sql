-- The CSV export reads back as the sensor table.
SELECT * FROM sensor_data
