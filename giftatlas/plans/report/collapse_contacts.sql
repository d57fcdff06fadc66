FROM contact_records
