SELECT cs_owner, nullif(d.email, '') AS email, (d.email <> '') IS TRUE AS routed
FROM report_owners LEFT JOIN recipient_directory d USING (cs_owner)
