SELECT * FROM header_columns ANTI JOIN bronze_columns USING (table_name, column_name)
