-- The fact_title_ratings table of the warehouse.
SELECT * FROM fact_title_ratings
