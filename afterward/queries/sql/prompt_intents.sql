SELECT request_id, intent FROM questions
