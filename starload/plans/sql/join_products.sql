-- uses: cleaned_inputs
SELECT * EXCLUDE (total_price) FROM wide
