-- uses: loaded_touches
SELECT * FROM lead_touches ANTI JOIN loaded_touches USING (id)
UNION ALL
SELECT * FROM loaded_touches
