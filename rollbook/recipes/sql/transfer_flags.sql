SELECT row_id, if(entry_status = 'Transfer', 'Y', 'N') AS is_transfer FROM enrollment
