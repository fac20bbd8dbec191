-- A relation of market fields as sent, with its times parsed and its two floats narrowed.
SELECT
    * EXCLUDE (times, floats) REPLACE (
        times[1] AS ath_date,
        times[2] AS atl_date,
        times[3] AS last_updated,
        floats[1] AS total_volume,
        floats[2] AS circulating_supply
    )
FROM (
    SELECT
        *,
        [
            CASE WHEN f.date != '' AND f.hour < '24' THEN try_cast(
                regexp_replace(f.date, '^(\d{4})(\d\d)', '\1-\2-')
                || 'T' || lpad(f.hour, 2, '0') || ':' || lpad(f.minute, 2, '0')
                || ':' || lpad(f.second, 2, '0') || '.' || f.fraction || '0'
                || if(f.zone = '', 'Z', f.zone) AS TIMESTAMPTZ
            ) END
            FOR f IN [
                regexp_extract(
                    t,
                    '^(\d{4}-\d\d-\d\d|\d{8})(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?'
                    || '(Z|[+-]\d\d(?::?\d\d)?)?)?$',
                    ['date', 'hour', 'minute', 'second', 'fraction', 'zone']
                )
                FOR t IN [ath_date, atl_date, last_updated]
            ]
        ] AS times,
        [
            coalesce(try_cast(x AS FLOAT), sign(x) * 'infinity'::FLOAT)
            FOR x IN [total_volume, circulating_supply]
        ] AS floats
    FROM $relation
)
