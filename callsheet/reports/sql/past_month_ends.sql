SELECT last_day(DATE '2025-09-01' + to_months(months::INT)) AS day FROM range(12) counted (months)
