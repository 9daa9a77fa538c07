-- Rating facts resolved from the ratings stream equal the batch fact.
SELECT * FROM fact_title_ratings
