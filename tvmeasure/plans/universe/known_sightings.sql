-- The sightings that name both a country and an id.
-- uses: source_sightings
SELECT * FROM source_sightings WHERE country IS NOT NULL AND audience_id IS NOT NULL
