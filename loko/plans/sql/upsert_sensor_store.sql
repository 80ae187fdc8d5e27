-- The merged store equals the sensor table built from the whole list.
SELECT * FROM sensor_data
