-- The UTM sources under which the ad platform's traffic arrives.
SELECT unnest(['yandex', 'ya.direct', 'yandex_context', 'yandex_apartments', 'ya_apartments', 'realtyyandex'])
