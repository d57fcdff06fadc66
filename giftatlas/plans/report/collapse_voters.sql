FROM voter_records
