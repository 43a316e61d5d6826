-- uses: ad_sources
SELECT DISTINCT ON (estate_buy_id)
       estate_buy_id,
       id AS touch_id,
       if(trim(lower(utm_source), ' ') IN (FROM ad_sources)
          OR regexp_matches(lower(concat(utm_campaign, '|', utm_content)), 'cid:|gid:'), 1, 2) AS touch_class,
       date_added, channel_type, channel_name, channel_medium, utm_source, utm_medium, utm_campaign,
       utm_content, utm_term, utm_keyword, utm_campaign_id, utm_ad_id, utm_phrase_id
FROM lead_touches
WHERE estate_buy_id IS NOT NULL
ORDER BY touch_class, date_added DESC NULLS LAST, updated_at DESC NULLS LAST, id DESC
