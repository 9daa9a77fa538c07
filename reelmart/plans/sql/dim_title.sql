-- The dim_title table of the warehouse.
SELECT * FROM dim_title
