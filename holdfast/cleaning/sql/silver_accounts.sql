SELECT
    account_id,
    (SELECT as_name FROM text_forms WHERE raw = a.company_name) AS company_name,
    lower(trim(a.billing_email, ' ')) AS billing_email,
    (SELECT as_domain FROM text_forms WHERE raw = a.billing_email) AS email_domain,
    (SELECT as_label FROM text_forms WHERE raw = a.segment) AS segment,
    (SELECT as_label FROM text_forms WHERE raw = a.industry) AS industry,
    (SELECT as_label FROM text_forms WHERE raw = a.country) AS country,
    (SELECT as_label FROM text_forms WHERE raw = a.plan) AS plan,
    (SELECT as_label FROM text_forms WHERE raw = a.status) AS status,
    employee_count,
    mrr,
    (SELECT as_name FROM text_forms WHERE raw = a.cs_owner) AS cs_owner,
    created_date,
    last_qbr_date,
    ingested_at,
    if(a.health_score IS NULL, NULL, least(greatest(a.health_score, 0), 100)) AS health_score,
    if(a.nps_score BETWEEN 0 AND 10, a.nps_score, NULL) AS nps_score
FROM crm_accounts a
WHERE contains(a.billing_email, '@')
