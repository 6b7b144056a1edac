-- uses: cleaned_inputs
SELECT * FROM wide
