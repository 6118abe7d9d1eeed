SELECT * FROM (${scenario_cases})
