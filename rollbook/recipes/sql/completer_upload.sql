SELECT cip_code, degree_level, completion_term, race, gender FROM completions
