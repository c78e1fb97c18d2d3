SELECT * FROM raw_properties
