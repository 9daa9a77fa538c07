-- The dim_role table of the warehouse.
SELECT * FROM dim_role
