-- What people type into a field that has no value.
SELECT unnest(['', 'n/a', 'na', 'null', 'none', '-', '--', 'undefined', '(blank)']) AS word
