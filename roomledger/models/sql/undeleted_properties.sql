SELECT * FROM {staged_properties} WHERE NOT is_deleted
