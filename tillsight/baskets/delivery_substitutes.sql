-- uses: avoided_pairs
SELECT * EXCLUDE (channel) FROM avoided_pairs WHERE channel = 'delivery'
