-- Every dated version of a touch under an id of its own, so that each can be parsed.
SELECT * REPLACE (row_number() OVER (ORDER BY version) AS id), version.id AS source_id
FROM crm_utm version
WHERE version.id IS NOT NULL AND date_added IS NOT NULL
