SELECT *, violations = 0 AS passed FROM {{business_violations over live}}
