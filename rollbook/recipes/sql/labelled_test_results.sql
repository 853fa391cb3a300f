SELECT row_id, test_id || ' ' || test_component AS test FROM applications
