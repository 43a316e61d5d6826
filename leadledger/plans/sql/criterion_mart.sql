-- The rebuild publishes the rows unchanged.
-- uses: criterion_rows
SELECT * FROM criterion_rows
