SELECT * FROM {loaded_documents} WHERE table_name = 'tenancies'
