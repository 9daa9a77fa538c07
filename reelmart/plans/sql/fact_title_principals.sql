-- The fact_title_principals table of the warehouse.
SELECT * FROM fact_title_principals
