-- uses chain
SELECT * FROM deduped
