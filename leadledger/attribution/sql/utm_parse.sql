-- uses: ad_sources
WITH folded AS (
    SELECT *,
           list_transform(
               [channel_type, channel_name, channel_medium, utm_source, utm_medium, utm_campaign,
                utm_content, utm_term, utm_keyword, utm_campaign_id, utm_ad_id, utm_phrase_id],
               lambda tag: lower(replace(coalesce(tag, ''), 'ё', 'е'))
           ) AS tags
    FROM lead_touches
), joined AS (
    SELECT *, array_to_string(tags, '|') AS all_utm_text FROM folded
), searched AS (
    SELECT *,
           [[regexp_extract(all_utm_text, 'cid:(\d+)', 1), regexp_extract(all_utm_text, 'campaign_id:(\d+)', 1), utm_campaign_id],
            [regexp_extract(all_utm_text, 'gid:(\d+)', 1)],
            [regexp_extract(all_utm_text, 'phid:(\d+)', 1), utm_phrase_id],
            [regexp_extract(all_utm_text, 'phid:(\d+)', 1), regexp_extract(all_utm_text, 'ret:(\d+)', 1), regexp_extract(all_utm_text, 'dsa:(\d+)', 1)]
           ].list_transform(lambda places: list_filter(places, lambda place: place <> '')[1])
            .list_transform(lambda found: TRY_CAST(regexp_extract(found, '^ *([+-]?\d+) *$', 1) AS BIGINT)) AS ids
    FROM joined
)
SELECT id AS touch_id,
       trim(tags[4], ' ') AS utm_source_norm,
       trim(tags[5], ' ') AS utm_medium_norm,
       trim(tags[6], ' ') AS utm_campaign_norm,
       trim(tags[7], ' ') AS utm_content_norm,
       trim(tags[8], ' ') AS utm_term_norm,
       all_utm_text,
       ids[1] AS parsed_campaign_id,
       ids[2] AS parsed_ad_group_id,
       ids[3] AS parsed_phrase_id,
       ids[4] AS parsed_criterion_id,
       regexp_matches(all_utm_text, 'cid:|gid:|phid:|aid:')
       OR (trim(tags[4], ' ') IN (FROM ad_sources)
           AND utm_medium_norm IN ('cpc', 'cpc_search', 'cpc_mk', 'context', 'контекст')) AS is_candidate
FROM searched
