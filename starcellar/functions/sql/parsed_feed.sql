-- The staged rows with their sale date, their three ids, and each numeric column as n_<column>.
SELECT
    *,
    CASE
        WHEN regexp_full_match(trim(date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT contains(date, '/0000')
            THEN try_strptime(trim(date, ' '), '%m/%d/%Y')::DATE
        WHEN regexp_full_match(trim(date, ' '), '(?s)[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?')
            AND NOT starts_with(trim(date, ' '), '0000')
            THEN try_strptime(trim(date, ' ')[:10], '%Y-%m-%d')::DATE
    END AS sale_date,
    TRY_CAST(trunc(n_store) AS BIGINT) AS store_id,
    regexp_replace(trim(itemno, ' '), '\.0$', '') AS item_id,
    regexp_replace(trim(vendor_no, ' '), '\.0$', '') AS vendor_id
FROM (
    SELECT
        *,
        list_transform(
            [trim(COLUMNS('^(store|pack|bottle_volume_ml|state_bottle_.*|sale_.*)$'), ' ')],
            lambda text: CASE
                WHEN regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                    AND isfinite(TRY_CAST(text AS DOUBLE))
                    THEN TRY_CAST(text AS DOUBLE)
            END
        )[1] AS "n_\1"
    FROM staging_sales
)
