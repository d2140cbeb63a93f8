SELECT request_id, guideline_rank, guideline_id, relevance FROM rankings
