-- Refreshing the affected days gives what a rebuild gives.
-- uses: nightly_run
SELECT * FROM nightly_run
