WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
),
places AS (
    SELECT lang, unnest(words) AS w1, unnest(words[2:]) AS w2, unnest(words[3:]) AS w3, unnest(words[4:]) AS w4
    FROM pieces
),
counts AS (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS f
    FROM (SELECT lang, unnest([w1, w1 || ' ' || w2, w1 || ' ' || w2 || ' ' || w3,
        w1 || ' ' || w2 || ' ' || w3 || ' ' || w4]) AS phrase FROM places)
    WHERE phrase IS NOT NULL GROUP BY lang, phrase HAVING f >= 30
),
scored AS (
    SELECT whole.lang, whole.phrase, whole.f AS a, head.f AS l, tail.f AS r,
        (2000000 * whole.f::hugeint // (head.f::hugeint + tail.f))::bigint AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS cut FROM counts) whole
    JOIN counts head ON head.lang = whole.lang AND head.words = whole.words[:cut]
    JOIN counts tail ON tail.lang = whole.lang AND tail.words = whole.words[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, count(*) AS n FROM places GROUP BY lang) USING (lang)
WHERE NOT EXISTS (
    FROM counts longer
    WHERE longer.lang = scored.lang AND len(longer.words) > 2 AND longer.phrase <> scored.phrase
        AND contains(' ' || longer.phrase || ' ', ' ' || scored.phrase || ' ') AND 100 * longer.f >= 80 * a
)
QUALIFY rank <= 2000
