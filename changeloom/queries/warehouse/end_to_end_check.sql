SELECT 0 AS round_no, * FROM {{mart_figures}}
UNION ALL SELECT 1, * FROM {{mart_figures over log_after_april}}
UNION ALL SELECT 2, * FROM {{mart_figures over log_after_may}}
UNION ALL SELECT 3, * FROM {{mart_figures over complete_log}}
