SELECT * FROM oee_breaches
