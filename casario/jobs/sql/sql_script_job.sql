SELECT 1 AS comando, * FROM ${state_overview}
UNION ALL BY NAME
SELECT 2 AS comando, * FROM ${overdue_projects}
UNION ALL BY NAME
SELECT 3 AS comando, * FROM ${underfunded_projects}
UNION ALL BY NAME
SELECT 4 AS comando, * FROM ${beneficiary_profile}
UNION ALL BY NAME
SELECT 6 AS comando, * FROM ${payments_by_stage}
