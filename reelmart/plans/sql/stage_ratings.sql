-- Staged ratings.
SELECT tconst, averageRating AS average_rating, numVotes AS num_votes FROM ratings
