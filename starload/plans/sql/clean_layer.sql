-- uses: cleaned_inputs
SELECT * FROM clean_layer
