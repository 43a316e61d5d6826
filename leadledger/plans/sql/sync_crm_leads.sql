-- uses: loaded_leads
SELECT * FROM leads ANTI JOIN loaded_leads USING (estate_buy_id)
UNION ALL
SELECT * FROM loaded_leads
