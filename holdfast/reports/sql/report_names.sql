SELECT cs_owner, 'churn_' || replace(lower(cs_owner), ' ', '_') || '_20240331' AS report_name FROM report_owners
