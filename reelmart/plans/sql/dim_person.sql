-- The dim_person table of the warehouse.
SELECT * FROM dim_person
