SELECT * FROM tier_rates
