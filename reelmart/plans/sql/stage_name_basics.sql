-- Staged people.
SELECT * FROM staged_people
