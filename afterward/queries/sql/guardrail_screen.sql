SELECT request_id, violation_type IS NULL AS allowed, violation_type, NOT allowed AS defer_to_clinician FROM questions
