-- The dim_date table of the warehouse.
SELECT * FROM dim_date
