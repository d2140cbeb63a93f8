SELECT * FROM checklists
