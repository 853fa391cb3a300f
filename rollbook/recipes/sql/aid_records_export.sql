FROM aid_records
