-- uses: corrected_maps
SELECT * EXCLUDE (kind) FROM corrected_maps WHERE kind = 'expanded'
