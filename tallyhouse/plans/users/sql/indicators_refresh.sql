WITH people AS (FROM usuarios), jobs AS (FROM empresas),
-- include plans/users/sql/_indicators.sql
SELECT * FROM indicators
