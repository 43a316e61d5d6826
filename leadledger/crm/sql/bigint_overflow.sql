WITH cells AS (
    UNPIVOT crm_utm
    ON utm_campaign_id, utm_ad_id, utm_phrase_id, yandex_cid, roistat_cid, facebook_id
    INTO NAME column_name VALUE cell
), counted AS (
    SELECT column_name, trim(cell, ' ') AS bad_value, count(*) AS value_rows
    FROM cells
    WHERE regexp_full_match(bad_value, '[+-]?[0-9]+') AND TRY_CAST(bad_value AS BIGINT) IS NULL
    GROUP BY ALL
)
SELECT *, (sum(value_rows) OVER (PARTITION BY column_name))::BIGINT AS column_rows
FROM counted
QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY bad_value) <= 20
