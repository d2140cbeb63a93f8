SELECT * FROM fairness
