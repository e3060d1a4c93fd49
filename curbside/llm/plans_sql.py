"""DuckDB reference queries for the exactly reproducible outputs of :mod:`curbside.llm.plans`, over a ``documents`` view."""

PATTERN_COUNTS = r"""
    WITH matches AS (
        SELECT doc_id,
            regexp_extract_all(text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+') AS emails,
            regexp_extract_all(text, '[0-9]+(\.[0-9]+){3}') AS addresses,
            [regexp_extract_all(m, '[0-9]')::INT[] FOR m IN regexp_extract_all(text, '[0-9]([ -]?[0-9])+')] AS cards,
            [regexp_extract_all(m, '[0-9]') FOR m IN regexp_extract_all(text, '\+[0-9][ ().0-9-]+[0-9]')] AS phones
        FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents))
    SELECT doc_id, len(emails) AS n_email,
        len([a FOR a IN addresses IF list_max(string_split(a, '.')::DOUBLE[]) <= 255]) AS n_ip,
        len(list_filter(cards, lambda digits: len(digits) BETWEEN 12 AND 19 AND list_sum(list_transform(
            list_reverse(digits), lambda d, place: if(place % 2 = 1, d, 2 * d - if(d > 4, 9, 0)))) % 10 = 0)) AS n_card,
        len([digits FOR digits IN phones IF len(digits) BETWEEN 9 AND 15]) AS n_phone
    FROM matches"""

SOURCE_TARGETS = r"""
    WITH sources AS (
        SELECT source, sum(len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')))::BIGINT AS source_size,
            [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
        FROM documents GROUP BY source),
    levels AS (
        SELECT (1.5 * sum(source_size) OVER () - 2 * coalesce(sum(source_size) OVER capped, 0))
            / (sum(weight) OVER () - coalesce(sum(weight) OVER capped, 0)) AS per_weight
        FROM sources WINDOW capped AS (ORDER BY source_size / weight ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
    SELECT source, source_size, least(2 * source_size, weight * (SELECT max(per_weight) FROM levels))::DOUBLE AS target
    FROM sources"""
