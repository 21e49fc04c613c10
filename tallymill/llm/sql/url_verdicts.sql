WITH rules (on_host, prefix, says) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
        ('org', '/fr/', 'allow')
),
parts AS (
    SELECT
        page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        regexp_replace(host, '^.*@|\.?(:[0-9]*)?$', '', 'g') AS site,
        site || if(path = '', '/', path) AS address,
        length(regexp_replace(html,
            '(?is)<script.*?(</script>|\z)|<style.*?(</style>|\z)|<[^>]*(>|\z)|[ \t\n\r]+', '', 'g')) AS visible
    FROM pages
),
thin AS (SELECT address FROM parts WHERE host != '' GROUP BY address HAVING max(visible) < 500),
marked AS (
    SELECT *, address IN (SELECT address FROM thin) OR list_has_any(regexp_split_to_array(site, '[.-]'),
        ['casino', 'poker', 'bets', 'betting', 'adult', 'porn', 'xxx', 'pills', 'viagra']) AS listed
    FROM parts
)
SELECT page_id, host, path, on_host || prefix AS rule, coalesce(says, if(listed, 'block', 'allow')) AS verdict, listed
FROM marked LEFT JOIN rules ON ends_with('.' || host, '.' || on_host) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(on_host || prefix) DESC) = 1
