-- uses: linked_pairs
SELECT * FROM linked_pairs
