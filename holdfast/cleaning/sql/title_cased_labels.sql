SELECT r.*, as_label AS result
FROM raw_texts r LEFT JOIN text_forms USING (raw)
WHERE column_name IN ('segment', 'industry', 'country', 'plan', 'status', 'renewal_status', 'payment_status',
                      'feature_module', 'category', 'priority')
