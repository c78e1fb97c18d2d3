SELECT * FROM {current_documents(raw_properties, property_updates)}
