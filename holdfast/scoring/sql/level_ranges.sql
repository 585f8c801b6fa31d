SELECT * FROM (VALUES ('Alto', 60, 100), ('Medio', 35, 59), ('Baixo', 0, 34)) levels(risk_level, lowest, highest)
